"""Monthly revenue forecasting, chain-wide or by store, category or product."""
