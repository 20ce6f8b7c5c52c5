"""Tables updated incrementally from weekly file deliveries or a stream.

Reports and flights can arrive months late and must still be included, so a watermark would either drop them
or hold months of state in executor memory. State is persisted in the tables instead: each delivery
is appended, or rewrites only the affected date partitions.
"""
