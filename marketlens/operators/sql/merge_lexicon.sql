-- Base words not overridden, plus the twelve domain overrides.
WITH o(word, valence) AS (VALUES ('bullish', 2.0), ('pump', 1.5), ('surge', 1.5), ('etf', 1.5), ('dump', -1.5),
    ('attack', -1.5), ('bearish', -2.0), ('hack', -2.0), ('war', -2.0), ('ban', -2.0), ('scam', -2.5), ('collapse', -2.5))
SELECT word, valence, 'base' AS source FROM lexicon WHERE word NOT IN (SELECT word FROM o)
UNION ALL SELECT word, CAST(valence AS DOUBLE), 'override' FROM o
