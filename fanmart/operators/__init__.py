"""Column-name-agnostic operators: top-1 per group, dense numbering, chunked
running totals, neighbours and fills, day-binned interval joins, salted and
size-checked joins, and connected components."""
