"""DuckDB SQL equivalents of the student queries, each named after its query function."""

PROJECT_COLUMNS = "SELECT id AS student_id, code AS student_code, name AS student_name, age FROM student"

FILTER_RANGE = "SELECT id, code, name, age FROM student WHERE age BETWEEN 22 AND 26"

LOOKUP_BY_KEY = """
    SELECT * REPLACE (coalesce(intro, '') AS intro) FROM (
        SELECT 'id' AS lookup, * FROM student WHERE id = 1
        UNION ALL (SELECT 'code', * FROM student WHERE lower(code) = 'st000000009' ORDER BY id LIMIT 1))"""

SORT_ROWS = f"""
    SELECT 'all_ascending' AS listing, row_number() OVER (ORDER BY age NULLS FIRST, id) AS position,
           id, code, name, age
    FROM student
    UNION ALL SELECT 'range_descending', row_number() OVER (ORDER BY age DESC, id), * FROM ({FILTER_RANGE})"""

PAGE_ROWS = """
    SELECT row_number() OVER (ORDER BY id) AS position, id, code, name, age
    FROM student ORDER BY id LIMIT 3 OFFSET 3"""

PAGINATE_ALL = """
    SELECT id, code, name, age, (row_number() OVER (ORDER BY id) - 1) // 3 AS page,
           ((row_number() OVER (ORDER BY id) - 1) % 3)::INT AS slot, count(*) OVER () AS total_rows
    FROM student"""

COERCE_AND_FILL = """
    SELECT change_id, coalesce(code, '') AS code, coalesce(name, '') AS name,
           if(bad, NULL, coalesce(nullif(try_cast(age_text AS DOUBLE), 'NaN'), 0)) AS age,
           coalesce(intro, '') AS intro, if(bad, age_text, NULL) AS bad_age_text
    FROM (SELECT *, trim(age_text) <> '' AND try_cast(age_text AS DOUBLE) IS NULL AS bad FROM student_changes)"""

_VALID_FORMS = """(
    SELECT DISTINCT *, try_cast(age_text AS INT) AS age FROM student_changes
    WHERE regexp_full_match(age_text, ' *[+-]?[0-9]{1,9} *'))"""

INSERT_ROWS = f"""
    SELECT * FROM student
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM student) + row_number() OVER (ORDER BY change_id),
           code, name, age, avatar, intro
    FROM {_VALID_FORMS} WHERE op = 'insert'"""

UPDATE_ROWS = f"""
    WITH updated AS (
        SELECT student_id AS id, code, name, age, avatar, intro FROM {_VALID_FORMS}
        WHERE op = 'update' AND student_id IN (SELECT id FROM student)
        QUALIFY change_id = max(change_id) OVER (PARTITION BY student_id))
    SELECT * FROM updated UNION ALL SELECT * FROM student ANTI JOIN updated USING (id)"""

UPDATE_ROWS_BY_CODE = """
    SELECT s.* REPLACE (if(c.change_id IS NULL, s.name, c.name) AS name)
    FROM student s LEFT JOIN student_changes c ON c.op = 'rename' AND lower(c.code) = lower(s.code)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY c.change_id DESC) = 1"""

DELETE_ROWS = "SELECT * FROM student ANTI JOIN student_changes ON op = 'delete' AND student_id = id"

_UPLOADS = r"""(
    SELECT * FROM source_files
    WHERE file_path LIKE 'avatars/%' AND regexp_matches(file_path, '\.(png|jpg|jpeg|bmp)$', 'i')
      AND octet_length(content) > 0)"""

INGEST_ATTACHMENTS = f"""
    SELECT file_path, octet_length(content) AS n_bytes, to_base64(content) AS avatar FROM {_UPLOADS}"""

ATTACH_AVATARS = f"""
    SELECT student.* REPLACE (coalesce(to_base64(content), avatar) AS avatar)
    FROM student LEFT JOIN {_UPLOADS}
      ON regexp_matches(file_path, '_[^/]*$') AND lower(regexp_extract(file_path, '([^/]*)_[^/_]*$', 1)) = lower(code)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_path DESC) = 1"""

DECODE_ATTACHMENTS = r"""
    WITH joined AS (SELECT id, regexp_replace(avatar, '[\r\n]', '', 'g') AS encoded FROM student),
    decoded AS (
        SELECT *, CASE WHEN length(encoded) % 4 = 0 AND regexp_full_match(encoded, '[A-Za-z0-9+/]*={0,2}')
                       THEN hex(from_base64(encoded)) END AS digits
        FROM joined),
    typed AS (
        SELECT *, CASE WHEN digits LIKE '89504E470D0A1A0A%' THEN 'png' WHEN digits LIKE 'FFD8FF%' THEN 'jpeg'
                       WHEN digits LIKE '424D%' THEN 'bmp' END AS image_type,
               if(image_type IS NULL, '89504E470D0A1A0A', digits) AS image_hex
        FROM decoded)
    SELECT id, CASE WHEN coalesce(encoded, '') = '' THEN 'missing' WHEN digits IS NULL THEN 'corrupt'
                    WHEN image_type IS NULL THEN 'not_image' ELSE 'ok' END AS status,
           image_type, length(image_hex) // 2 AS n_bytes, image_hex
    FROM typed"""
