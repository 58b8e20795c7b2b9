"""DuckDB reference queries that independently verify :mod:`crystal_screen.plans.generation`."""

MISSING_SAMPLES = r"""
WITH named AS (
    SELECT unnest(regexp_extract(path, '(?s)^(.*?)([0-9]+)\.cif$', ['series', 'digits']))
    FROM cif_files
), present AS (
    SELECT DISTINCT series, digits::BIGINT AS number FROM named WHERE length(digits) BETWEEN 1 AND 18
)
SELECT series, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS n_missing
FROM present QUALIFY n_missing > 0"""

CONSOLIDATED_SNAPSHOTS = r"""
WITH named AS (
    SELECT path, nullif(text, '') AS content, regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(path, 'FM([0-9]{1,9})_(?:([0-9]{1,9})_)?([0-9]{1,9})\.cif$',
                          ['k', 's', 'n']) AS name
    FROM cif_files
), versions AS (
    SELECT *, name.k::INT AS condition_no, try_cast(name.s AS INT) AS s, name.n::INT AS sample_no
    FROM named WHERE name.k != ''
)
SELECT folder, condition_no, sample_no, path AS chosen_path,
       CASE WHEN content IS NULL THEN 'lost' WHEN s IS NULL THEN 'final' ELSE 'recovered' END AS status,
       count(*) OVER files AS n_files, count(DISTINCT content) OVER files AS n_versions
FROM versions WINDOW files AS (PARTITION BY folder, condition_no, sample_no)
QUALIFY row_number() OVER (files ORDER BY content IS NULL, s DESC NULLS FIRST, path) = 1"""

DUPLICATE_CONTENTS = """
SELECT sha256(text) AS sha256, count(*) AS n_files, count(DISTINCT run_id) AS n_runs,
       first(path ORDER BY modified_at, path) AS keep_path,
       strlen(text) * (count(*) - 1) AS redundant_bytes
FROM cif_files WHERE text != '' GROUP BY text HAVING count(*) > 1"""
