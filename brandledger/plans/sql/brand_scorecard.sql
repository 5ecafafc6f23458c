-- uses: scorecard_texts
SELECT COLUMNS(lambda name: name <> 'scenario' AND NOT contains(name, '_wk_'))
FROM scorecard_texts
WHERE scenario = 'operating'
