"""Data quality audits that report issues in an input batch and their impact on the star schema."""
