CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0.0 END
