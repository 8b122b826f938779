"""Reports on the star schema. Canceled orders are included unless a report states otherwise.

A ``sales`` argument is the sales fact table plus any extra columns listed in the function's
docstring, as returned by ``open_layers(...).sales(...)``.
"""
