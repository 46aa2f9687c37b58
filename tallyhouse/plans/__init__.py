"""The warehouse's DataFrame transformations.

None writes to a table. Those that estimate a lookup table's size or detect hot keys eagerly run
small Spark jobs; the rest are lazy.
"""
