"""DuckDB SQL reference queries that independently verify :mod:`crystal_screen.plans.structures`."""

_TERM_PATTERN = r"([xyz]|[0-9]+\.?[0-9]*|\.[0-9]+|[0-9]+/0*[1-9][0-9]*)"
_SUM_PATTERN = f"[+-]?{_TERM_PATTERN}([+-]{_TERM_PATTERN})*"

_VALIDATION_CTE = f"""
WITH cells AS (
    SELECT *, [cell.a, cell.b, cell.c] AS lengths, [cell.alpha, cell.beta, cell.gamma] AS angles,
           [cos(radians(angle)) FOR angle IN angles IF isfinite(angle)] AS k
    FROM structures
), checked AS (
    SELECT *, CASE
        WHEN len([v FOR v IN lengths IF isfinite(v) AND v > 0]) < 3
          OR len([v FOR v IN angles IF v > 0 AND v < 180]) < 3
          OR 1 - k[1] ** 2 - k[2] ** 2 - k[3] ** 2 + 2 * k[1] * k[2] * k[3] <= 1e-9 THEN 'bad_cell'
        WHEN coalesce(len(sites), 0) = 0 THEN 'no_sites'
        WHEN len(sites) > len([s FOR s IN sites
                 IF s.element != '' AND isfinite(s.x) AND isfinite(s.y) AND isfinite(s.z)
                 AND coalesce(s.occupancy > 0 AND s.occupancy <= 1, true)]) THEN 'bad_site'
        WHEN len(symops) > len([op FOR op IN symops
                 IF regexp_full_match(replace(lower(op), ' ', ''), '{_SUM_PATTERN},{_SUM_PATTERN},{_SUM_PATTERN}')])
             THEN 'bad_operation'
    END AS reason
    FROM cells
), listed AS (
    SELECT structure_id, generate_subscripts(sites, 1) - 1 AS listed_no, unnest(sites, recursive := true)
    FROM checked WHERE reason IS NULL
)"""

_ATOMS_CTE = f"""{_VALIDATION_CTE}, operations AS (
    SELECT structure_id, generate_subscripts(ops, 1) AS op_no, replace(lower(unnest(ops)), ' ', '') AS op
    FROM (SELECT structure_id, if(len(symops) > 0, symops, ['x,y,z']) AS ops FROM checked)
), moved AS (
    SELECT *, [list_sum([
        if(t[1] = '-', -1, 1) * CASE t[-1] WHEN 'x' THEN x WHEN 'y' THEN y WHEN 'z' THEN z
            ELSE abs(split(t, '/')[1]::DOUBLE) / coalesce(split(t, '/')[2]::DOUBLE, 1) END
        FOR t IN regexp_extract_all(part, '-?[^+-]+')]) FOR part IN split(op, ',')] AS image
    FROM listed JOIN operations USING (structure_id)
), atoms AS (
    SELECT structure_id, element, coalesce(occupancy, 1) AS occupancy, [v - floor(v) FOR v IN image] AS p
    FROM moved later WHERE NOT EXISTS (
        FROM moved WHERE structure_id = later.structure_id AND listed_no = later.listed_no
        AND op_no < later.op_no AND list_max([round(abs(d - round(d)), 9)
            FOR d IN [image[1] - later.image[1], image[2] - later.image[2], image[3] - later.image[3]]
        ]) < 0.001)
)"""

VALIDITY = f"""{_VALIDATION_CTE}
SELECT structure_id, reason IS NULL AS valid, reason FROM checked"""

ORDERED_SITES = f"""{_VALIDATION_CTE}
SELECT structure_id,
       (row_number() OVER (PARTITION BY structure_id
                           ORDER BY electronegativity NULLS LAST, element, listed_no) - 1)::INT AS site_no,
       listed_no::INT AS old_no, element, label, x, y, z
FROM listed LEFT JOIN element_properties USING (element)"""

COMPOSITION = rf"""{_ATOMS_CTE}, amounts AS (
    SELECT structure_id, element, count(*) AS n, round(sum(occupancy), 6) AS amount FROM atoms GROUP BY ALL
), units AS (
    SELECT structure_id, if(bool_and(amount = round(amount)),
                            list_reduce(list(amount::BIGINT), lambda p, q: gcd(p, q)), 1)::INT AS z
    FROM amounts GROUP BY structure_id
)
SELECT structure_id, sum(n)::INT AS n_atoms, count(*)::INT AS n_elements, z,
       string_agg(element || regexp_replace(printf('%.6f', amount), '\.?0+$', ''),
                  ' ' ORDER BY element) AS formula_sum,
       string_agg(element || if(amount = z, '', regexp_replace(printf('%.6f', amount / z), '\.?0+$', '')),
                  '' ORDER BY element) AS formula_reduced,
       string_agg(element, '-' ORDER BY element) AS chemical_system
FROM amounts JOIN units USING (structure_id) GROUP BY structure_id, z"""

DUPLICATE_STRUCTURES = f"""{_ATOMS_CTE}, contents AS (
    SELECT structure_id, list_sort(list(
        (element, [round(v + 1e-9, 5) % 1 FOR v IN p], round(occupancy + 1e-9, 5)))) AS content
    FROM atoms GROUP BY structure_id
)
SELECT structure_id, min(structure_id) OVER same AS canonical_id, count(*) OVER same AS group_size
FROM contents JOIN cells USING (structure_id)
WINDOW same AS (PARTITION BY content, [round(v + 1e-9, 5) FOR v IN lengths || angles])"""
