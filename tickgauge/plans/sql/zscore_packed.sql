SELECT * FROM {{instant_scores}}
