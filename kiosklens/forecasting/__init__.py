"""Random forest forecasts of daily metrics.

``forests`` trains one MLlib forest per target on a table of any size. ``per_series`` trains separate
forests for each of many short series. ``horizon`` builds the future rows that both score.
"""
