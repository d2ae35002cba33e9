SELECT timestamp, symbol,
    list({'window': "window", 'avg_price': avg_price, 'std_price': std_price} ORDER BY size) AS windows
FROM {{archive_windows}}
GROUP BY ALL
