"""The normalised model: one game table, four dimension tables, four bridge tables and the views built on them."""
