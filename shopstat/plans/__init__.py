"""Named jobs over the shop and statistics tables, each beside the SQL that states its result."""
