SELECT symbol, now.timestamp, prior.close_price AS previous_close,
    ln(now.close_price / prior.close_price) AS log_return
FROM {{closes}} now JOIN {{closes}} prior USING (symbol)
WHERE prior.timestamp = now.timestamp - INTERVAL 1 MINUTE
