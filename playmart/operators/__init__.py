"""General-purpose DataFrame operators that keep tasks small under data skew."""
