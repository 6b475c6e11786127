-- Each page's host and path, with the longest site rule that fits them, if any.
WITH located AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
policy (site, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT *, (
    SELECT arg_max(site || prefix, length(site || prefix)) FROM policy
    WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
) AS rule
FROM located
