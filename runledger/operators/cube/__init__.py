"""OLAP queries over a star schema, as issued by BI clients."""
