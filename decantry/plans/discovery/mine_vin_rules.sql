SELECT maker, vin_position, vin_char,
       first(text_class ORDER BY text_class IS NULL, votes DESC, text_class) AS powertrain_code,
       (sum(votes) FILTER (text_class IS NOT NULL))::BIGINT AS support,
       max(votes) FILTER (text_class IS NOT NULL) AS agreeing,
       coalesce(max(votes) FILTER (text_class IS NULL), 0) AS would_decide
FROM (SELECT left(vin, 3) AS maker, vin_position, vin[vin_position] AS vin_char, text_class,
             count(*) AS votes
      FROM (SELECT *, unnest([4, 5, 6, 7, 8]) AS vin_position FROM vehicles WHERE rule_id IS NULL)
      GROUP BY ALL)
GROUP BY ALL
HAVING support >= 10 AND 5 * agreeing >= 4 * support
