"""Reading raw lines and curated tables; writing curated tables, quarantine and reports."""
