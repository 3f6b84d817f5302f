"""Table-in, table-out business rules; none of them writes or collects rows."""
