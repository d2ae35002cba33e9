SELECT * FROM {{current_documents}} WHERE isfinite(zscore_price)
