"""Complete jobs over a folder of tables, with the standard analysis parameters."""
