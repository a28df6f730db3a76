"""OLAP cube: aggregation by any combination of dimension attributes, with subtotals, storage and refresh."""
