"""Parameterised reports over the warehouse.

Each report is a function ``report(w, **params) -> DataFrame`` over a
``Warehouse``.  Facts are aggregated on their keys *before* they meet a
dimension wherever the grouping allows, so the join sees one row per key
instead of one row per fact, and dimension filters (one airport, one year)
are applied to the small dimension and reach the fact as a join filter.

Text matches (airport codes, country and metric names) ignore case, and
country and metric names also ignore accents, as the warehouse's unique keys
do.
"""
