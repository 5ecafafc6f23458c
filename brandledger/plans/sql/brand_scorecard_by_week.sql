-- uses: scorecard_texts
SELECT COLUMNS(lambda name: name <> 'scenario' AND NOT contains(name, 'last_6w_'))
FROM scorecard_texts
WHERE scenario = 'estimate'
