"""The size up to which a side of a join may be broadcast."""

# Rows a side may have to be broadcast.  Task lists, file listings and table
# definitions stay far below this at any realistic deployment; past it the
# join falls back to a shuffle join, where adaptive execution still handles
# skew.
BROADCAST_MAX_ROWS = 500_000
