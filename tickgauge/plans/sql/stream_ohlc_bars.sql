SELECT * FROM {{live_bars}}
