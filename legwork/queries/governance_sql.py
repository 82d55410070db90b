"""DuckDB reference SQL for the queries in `governance`."""

_EDGES = """edges AS MATERIALIZED (
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target
    FROM lineage_log WHERE source <> '' AND target <> '' AND source <> target)"""

_FULL_NAME = "table_catalog || '.' || table_schema || '.' || table_name"

CATALOG_TABLE_INVENTORY = f"""
    SELECT *,
        (SELECT count(*) FROM catalog_tags tags
            WHERE (catalog_name, schema_name, tags.table_name)
                = (table_catalog, table_schema, listed.table_name)) AS n_tags,
        (SELECT max(event_time) FROM lineage_log WHERE target_table_full_name = {_FULL_NAME})
            AS last_written
    FROM (
        SELECT table_catalog, table_schema, table_name, count(*) AS n_columns
        FROM catalog_columns GROUP BY ALL) listed"""

DOCUMENTATION_COVERAGE = """
    SELECT table_catalog, table_schema, table_name, count(*) AS colunas,
        colunas - count(nullif(comment, '')) AS sem_comentario,
        (2000 * (colunas - sem_comentario) + colunas) // (2 * colunas) / 10 AS pct_documentado
    FROM catalog_columns WHERE table_schema IN ('silver', 'gold') GROUP BY 1, 2, 3"""

TAG_REPORT = """
    SELECT schema_name, table_name, tag_name, tag_value
    FROM catalog_tags WHERE catalog_name = 'aviacao' AND schema_name IN ('silver', 'gold')"""

TAG_POLICY_GAPS = """
    WITH needed AS (
        SELECT DISTINCT table_catalog, table_schema, table_name, unnest(CASE table_schema
            WHEN 'silver' THEN ['camada', 'dominio', 'fonte', 'grao']
            WHEN 'gold' THEN ['camada', 'dominio', 'consumo', 'grao', 'padrao'] END) AS tag_name
        FROM catalog_columns)
    SELECT needed.*,
        CASE WHEN tags.tag_name IS NULL THEN 'missing'
            WHEN coalesce(tag_value, '') = '' THEN 'empty'
            WHEN tags.tag_name = 'camada' AND tag_value <> table_schema THEN 'wrong_layer'
        END AS problem,
        tag_value
    FROM needed LEFT JOIN catalog_tags tags
        ON catalog_name = table_catalog AND schema_name = table_schema
        AND tags.table_name = needed.table_name AND tags.tag_name = needed.tag_name
    WHERE problem IS NOT NULL"""

COLUMN_COMMENT_INHERITANCE = f"""
    WITH {_EDGES}, named AS (SELECT *, {_FULL_NAME} AS name FROM catalog_columns)
    SELECT gap.name AS table_full_name, gap.column_name, count(*) AS donors,
        min(donor.name) AS donor_table, first(donor.comment ORDER BY donor.name) AS proposed_comment
    FROM named gap
    JOIN edges ON target = gap.name
    JOIN named donor ON donor.name = source AND donor.column_name = gap.column_name
    WHERE coalesce(gap.comment, '') = '' AND donor.comment <> '' GROUP BY 1, 2"""

LINEAGE_RECENT_EDGES = """
    SELECT DISTINCT if(source_table_full_name <> '', source_table_full_name, '(arquivo no volume)')
        AS origem, target_table_full_name AS destino
    FROM lineage_log
    WHERE starts_with(destino, 'aviacao.')
        AND (SELECT max(event_date) FROM lineage_log) - event_date <= 7"""

LINEAGE_DOWNSTREAM_IMPACT = f"""
    WITH RECURSIVE {_EDGES},
    reached (table_full_name, hops, via) USING KEY (table_full_name) AS (
        SELECT 'aviacao.bronze.etapas', 0, NULL::varchar
        UNION ALL
        SELECT target, hops + 1, min(source)
        FROM reached JOIN edges ON source = table_full_name
        WHERE target NOT IN (SELECT table_full_name FROM recurring.reached) GROUP BY 1, 2)
    SELECT * FROM reached WHERE hops > 0"""

LINEAGE_UPSTREAM_PROVENANCE = f"""
    WITH RECURSIVE {_EDGES},
    reached (gold_table, ancestor, hops) USING KEY (gold_table, ancestor) AS (
        SELECT DISTINCT target, target, 0 FROM edges WHERE string_split(target, '.')[2] = 'gold'
        UNION ALL
        SELECT DISTINCT gold_table, source, hops + 1
        FROM reached JOIN edges ON target = ancestor
        WHERE NOT EXISTS (
            FROM recurring.reached seen
            WHERE seen.gold_table = reached.gold_table AND seen.ancestor = source))
    SELECT gold_table, ancestor, hops,
        count(event_id) FILTER (coalesce(source_table_full_name, '') = '') > 0 AS from_file,
        max(event_time) AS last_written
    FROM reached LEFT JOIN lineage_log ON target_table_full_name = ancestor
    WHERE hops > 0 GROUP BY 1, 2, 3"""

LINEAGE_REBUILD_ORDER = f"""
    WITH RECURSIVE {_EDGES},
    closure (source, target) AS (
        FROM edges
        UNION SELECT closure.source, edges.target
        FROM closure JOIN edges ON edges.source = closure.target),
    held AS (
        SELECT target FROM closure
        WHERE source IN (SELECT source FROM closure WHERE source = target)),
    names AS (
        SELECT DISTINCT unnest([source_table_full_name, target_table_full_name]) AS name
        FROM lineage_log),
    paths (name, steps) AS (
        SELECT name, 0 FROM names WHERE name NOT IN (FROM held)
        UNION SELECT target, steps + 1
        FROM paths JOIN edges ON source = name WHERE target NOT IN (FROM held))
    SELECT name AS table_full_name, max(steps) AS wave, wave IS NULL AS blocked
    FROM names LEFT JOIN paths USING (name) WHERE name <> '' GROUP BY 1"""
