-- uses: scorecard_figures
SELECT COLUMNS(lambda name: name <> 'scenario' AND NOT contains(name, '_wk_'))
FROM scorecard_figures
WHERE scenario = 'operating'
