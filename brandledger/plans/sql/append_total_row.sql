-- uses: scorecard_amounts
SELECT COLUMNS(lambda name: name <> 'scenario' AND NOT contains(name, '_wk_'))
FROM scorecard_amounts
WHERE scenario = 'operating'
