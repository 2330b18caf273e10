"""Reading and writing the lake: raw tables, archives, bronze, silver and gold."""
