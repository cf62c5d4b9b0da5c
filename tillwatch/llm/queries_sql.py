"""DuckDB SQL equivalents of the ``queries`` that can be expressed in SQL."""

from __future__ import annotations

URL_VERDICTS = """
WITH rules(verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS id, page_id, url,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict, url
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(site || start) DESC) = 1
"""
