-- Per landed file: the member to read, and whether it can be read.
SELECT FILE_ID, CAST(ANO AS INTEGER) AS ANO, SOURCE_PATH,
       CASE WHEN lower(FILE_FORMAT) = 'zip'
             AND regexp_full_match(regexp_extract(ARCHIVE_MEMBER, '([^/]*)$', 1), 'MICRODADOS_EXAME_.*\.csv')
            THEN ARCHIVE_MEMBER END AS DATA_MEMBER,
       CASE WHEN lower(FILE_FORMAT) = 'csv' THEN true
            WHEN lower(FILE_FORMAT) = 'zip'
            THEN coalesce(regexp_full_match(regexp_extract(ARCHIVE_MEMBER, '([^/]*)$', 1), 'MICRODADOS_EXAME_.*\.csv'), false)
            ELSE false END AS READABLE
FROM landed_files
