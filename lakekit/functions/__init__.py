"""Native column functions: parsing, formatting, dates, arithmetic, draws."""
