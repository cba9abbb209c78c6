-- Channel of each lead by the ordered UTM rules on its trimmed lower-case utm_source.
WITH l AS (
  SELECT id, utm_source, channel_code AS stored,
         lower(regexp_replace(utm_source, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS s
  FROM leads
),
c AS (
  SELECT id, utm_source, stored,
    CASE WHEN list_has_any(string_split_regex(s, '[^a-z]+'), ['vk', 'vkontakte', 'vkads']) THEN 'vk_ads'
         WHEN contains(s, 'yandex') OR contains(s, 'direct') OR contains(s, 'rsya')
           OR list_contains(string_split_regex(s, '[^a-z0-9_]+'), 'ya') THEN 'yandex_direct'
         WHEN contains(s, 'telegram') OR contains(s, 'tg_ads') OR contains(s, 'tgads')
           OR starts_with(s, 'tg') THEN 'telegram'
         WHEN contains(s, 'insta') OR s = 'ig' THEN 'instagram'
         WHEN contains(s, 'blog') OR contains(s, 'influen') THEN 'blogger'
         WHEN contains(s, 'avito') THEN 'avito'
         WHEN contains(s, 'metrika') OR contains(s, 'metrica') THEN 'yandex_metrika'
    END AS channel_code
  FROM l
)
SELECT id, utm_source, channel_code, channel_code IS DISTINCT FROM stored AS changed FROM c
