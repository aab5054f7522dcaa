-- Kindergartens listed on the latest fetch of each page, with the town of their zip code.
WITH p AS (SELECT * FROM school_pages
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
f AS (SELECT page_id,
         regexp_extract_all(html, 'id="GridView1_lblSchName_\d+"[^>]*>([^<]*)<', 1) AS name,
         regexp_extract_all(html, 'id="GridView1_lblCity_\d+"[^>]*>([^<]*)<', 1) AS county,
         regexp_extract_all(html, 'id="GridView1_lblPub_\d+"[^>]*>([^<]*)<', 1) AS types,
         regexp_extract_all(html, 'id="GridView1_hlAddr_\d+"[^>]*>([^<]*)<', 1) AS address,
         regexp_extract_all(html, 'id="GridView1_lblTel_\d+"[^>]*>([^<]*)<', 1) AS tel,
         regexp_extract_all(html, 'id="GridView1_hlUrl_\d+"[^>]*>([^<]*)<', 1) AS web_url,
         regexp_extract_all(html, 'id="GridView1_lblGenStd_\d+"[^>]*>([^<]*)<', 1) AS quota,
         regexp_extract_all(html, 'id="GridView1_lblCoopCom_\d+"[^>]*>([^<]*)<', 1) AS free_5,
         regexp_extract_all(html, 'id="GridView1_lblStdPub_\d+"[^>]*>([^<]*)<', 1) AS quasi_public,
         regexp_extract_all(html, 'id="GridView1_lblChildSvc_\d+"[^>]*>([^<]*)<', 1) AS after_school
      FROM p),
g AS (SELECT * FROM f WHERE len(county) = len(name) AND len(types) = len(name) AND len(address) = len(name) AND len(tel) = len(name) AND len(web_url) = len(name) AND len(quota) = len(name) AND len(free_5) = len(name) AND len(quasi_public) = len(name) AND len(after_school) = len(name)),
r AS (SELECT page_id, CAST(i - 1 AS INTEGER) AS row_idx,
       name[i] AS name,
       county[i] AS county,
       types[i] AS types,
       address[i] AS address,
       tel[i] AS tel,
       web_url[i] AS web_url,
       CASE WHEN trim(quota[i]) = '' THEN NULL ELSE TRY_CAST(quota[i] AS INTEGER) END AS quota,
       free_5[i] AS free_5,
       quasi_public[i] AS quasi_public,
       after_school[i] AS after_school
      FROM g, generate_series(1, len(name)) AS t(i)),
z AS (SELECT r.*, TRY_CAST(regexp_extract(address, '\[(\d+)\]', 1) AS INTEGER) AS postal_code FROM r)
SELECT z.*, pc.townname AS town FROM z LEFT JOIN postal_code pc ON pc.zipcode = z.postal_code
