"""Reading delivered tables and workbooks, and where jobs write."""
