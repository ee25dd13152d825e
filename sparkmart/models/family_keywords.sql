-- The temperament keywords and the points that each adds to a breed's score.
SELECT unnest(keywords) AS keyword, weight::BIGINT AS weight
FROM (VALUES
    (3, ['gentle', 'patient', 'tolerant', 'loving', 'affectionate', 'friendly', 'sweet-tempered', 'familial']),
    (2, ['playful', 'loyal', 'devoted', 'trustworthy', 'calm', 'easygoing', 'adaptable', 'sociable', 'good-natured',
         'even tempered', 'good-tempered', 'cheerful', 'merry', 'happy', 'joyful', 'people-oriented', 'companionable']),
    (1, ['intelligent', 'trainable', 'obedient', 'responsive', 'reliable', 'stable']),
    (-5, ['aggressive']),
    (-3, ['dominant', 'fierce']),
    (-2, ['territorial', 'suspicious', 'aloof']),
    (-1, ['independent', 'stubborn', 'willful', 'strong willed'])
) AS lists(weight, keywords)
