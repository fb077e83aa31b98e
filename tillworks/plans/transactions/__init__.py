"""Load, merge and aggregate order lines from warehouse tables and source files."""
