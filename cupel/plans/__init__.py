"""Pipeline orchestration: the daily run, its control totals and its recovery drill."""
