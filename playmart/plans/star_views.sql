-- The star schema in plain SQL over the raw line tables (DuckDB dialect).
-- Used as the reference the DataFrame jobs are tested against.
WITH song_records AS (
  SELECT file_path, line_no, json_keys(line) AS present_keys,
         CAST(line->>'$.num_songs' AS INTEGER) AS num_songs,
         line->>'$.artist_id' AS artist_id,
         CAST(line->>'$.artist_latitude' AS DOUBLE) AS artist_latitude,
         CAST(line->>'$.artist_longitude' AS DOUBLE) AS artist_longitude,
         line->>'$.artist_location' AS artist_location,
         line->>'$.artist_name' AS artist_name,
         line->>'$.song_id' AS song_id,
         line->>'$.title' AS title,
         CAST(line->>'$.duration' AS DOUBLE) AS duration,
         CAST(line->>'$.year' AS INTEGER) AS year
  FROM song_lines WHERE line <> ''
), first_records AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
), gated AS (
  SELECT *,
         list_has_all(present_keys, ['song_id', 'title', 'artist_id', 'year', 'duration']) AS accepted_song,
         list_has_all(present_keys, ['song_id', 'title', 'artist_id', 'year', 'duration',
                                     'artist_name', 'artist_location', 'artist_latitude', 'artist_longitude']) AS accepted_artist
  FROM first_records
), songs_raw AS (
  SELECT song_id, title, artist_id, year, duration FROM gated WHERE accepted_song
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
), songs AS (
  SELECT song_id, title, artist_id, CASE WHEN year >= 1000 THEN year END AS year, duration FROM songs_raw
), artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM gated WHERE accepted_artist
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
), events AS (
  SELECT file_path, line_no,
         line->>'$.artist' AS artist, line->>'$.auth' AS auth, line->>'$.firstName' AS firstName,
         line->>'$.gender' AS gender, CAST(line->>'$.itemInSession' AS INTEGER) AS itemInSession,
         line->>'$.lastName' AS lastName, CAST(line->>'$.length' AS DOUBLE) AS length,
         line->>'$.level' AS level, line->>'$.location' AS location, line->>'$.method' AS method,
         line->>'$.page' AS page, CAST(line->>'$.registration' AS DOUBLE) AS registration,
         CAST(line->>'$.sessionId' AS INTEGER) AS sessionId, line->>'$.song' AS song,
         CAST(line->>'$.status' AS INTEGER) AS status, CAST(line->>'$.ts' AS BIGINT) AS ts,
         line->>'$.userAgent' AS userAgent, line->>'$.userId' AS userId
  FROM log_lines WHERE line <> ''
), plays AS (
  SELECT file_path, line_no, artist, firstName, gender, lastName, length, level, location, page,
         sessionId, song, ts, userAgent, userId,
         epoch_ms(ts) AS start_time, CAST(NULLIF(userId, '') AS INTEGER) AS user_id
  FROM events WHERE page = 'NextSong'
), users AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) = 1
), time_dim AS (
  SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
         CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday
  FROM plays
), lookup AS (
  SELECT s.song_id, s.title, a.artist_id, a.name, s.duration
  FROM songs s LEFT JOIN artists a ON s.artist_id = a.artist_id
), matched AS (
  SELECT p.*, l.song_id, l.artist_id
  FROM plays p LEFT JOIN lookup l
    ON p.song IS NOT DISTINCT FROM l.title AND p.artist IS NOT DISTINCT FROM l.name
   AND p.length IS NOT DISTINCT FROM l.duration
), staged AS (
  SELECT start_time, user_id, level, song_id, artist_id, sessionId AS session_id, location,
         userAgent AS user_agent,
         CAST(row_number() OVER (ORDER BY file_path, line_no, song_id) AS BIGINT) AS id
  FROM matched
), songplays AS (
  SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, min(id) AS id
  FROM staged GROUP BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
), distinct_play_lines AS (
  SELECT p.* FROM plays p
  JOIN (SELECT file_path, line_no FROM log_lines WHERE line <> ''
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) = 1) f
    USING (file_path, line_no)
  WHERE p.user_id IS NOT NULL
)
