"""DataFrame-to-DataFrame transformations.

Operators distinguish two kinds of input. *Raw rows* may contain any number of duplicates and be heavily
skewed towards one place or file, so they are only mapped, aggregated with map-side combining, or passed
to ``join_lookup``. A *series* has one row per place and date, so the date range bounds each place's row
count. Window functions are only ever applied to series.
"""
