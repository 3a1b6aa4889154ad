"""Reference SQL (DuckDB dialect) for the silver and gold layers, written from the table definitions.

The jobs are tested against these statements over the same raw tables registered as views under
their own names.  Each layer is a common table expression; the per-query statements beside each job
select from them.
"""

SIGNUP_DATE_CASE = r"""CASE
      WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(signup_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(signup_date, '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(signup_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE)
    END"""

ENROLLMENT_DATE_CASE = r"""CASE
      WHEN regexp_full_match(enrollment_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(enrollment_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(enrollment_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(enrollment_date, '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(enrollment_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(enrollment_date, '%d/%m/%Y') AS DATE)
    END"""

LAUNCH_DATE_CASE = r"""CASE
      WHEN regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(launch_date, '%Y-%m-%d') AS DATE)
    END"""

ACTIVITY_TIMESTAMP_CASE = r"""CASE
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match("timestamp", '\d{1,2}-\d{1,2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d-%m-%Y %H:%M:%S')
      WHEN regexp_full_match("timestamp", '\d{1,2}-\d{1,2}-\d{4} \d{2}:\d{2}') THEN try_strptime("timestamp", '%d-%m-%Y %H:%M')
      WHEN regexp_full_match("timestamp", '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M')
    END"""

STAMP = r"regexp_extract(filename, '(\d{14})\.csv$', 1)"

LAYERS_SQL = f"""WITH
activity_events AS (
  SELECT min(log_id) AS log_id, student_id, course_id, activity_type, "timestamp", duration_min, filename
  FROM bronze_activities
  GROUP BY student_id, course_id, activity_type, "timestamp", duration_min, filename
),
numbered_events AS (
  SELECT row_number() OVER (ORDER BY filename NULLS FIRST, student_id NULLS FIRST, course_id NULLS FIRST,
           activity_type NULLS FIRST, "timestamp" NULLS FIRST, duration_min NULLS FIRST) AS log_id,
         student_id, course_id, activity_type, "timestamp", duration_min, filename
  FROM activity_events
),
silver_activities AS (
  SELECT log_id, student_id, course_id, coalesce(activity_type, 'unknown') AS activity_type,
         {ACTIVITY_TIMESTAMP_CASE} AS "timestamp",
         coalesce(duration_min, 0) AS duration_min, filename
  FROM numbered_events
),
silver_enrollments AS (
  SELECT enrollment_id, student_id, course_id, {ENROLLMENT_DATE_CASE} AS enrollment_date, filename,
         true AS is_current
  FROM (SELECT *, row_number() OVER (PARTITION BY student_id, course_id
                    ORDER BY {STAMP}, filename, enrollment_id NULLS LAST, enrollment_date NULLS LAST) AS rn
        FROM bronze_enrollments)
  WHERE rn = 1
),
student_loads AS (
  SELECT student_id, name, email, {SIGNUP_DATE_CASE} AS signup_date, location, {STAMP} AS stamp, filename,
         try_strptime(nullif({STAMP}, ''), '%Y%m%d%H%M%S') AS load_time
  FROM (SELECT *, row_number() OVER (PARTITION BY filename, student_id
                    ORDER BY name DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST,
                             location DESC NULLS LAST) AS rn
        FROM bronze_students)
  WHERE rn = 1
),
student_changes AS (
  SELECT *, row_number() OVER w AS k,
         (name IS DISTINCT FROM lag(name) OVER w) OR (email IS DISTINCT FROM lag(email) OVER w)
         OR (signup_date IS DISTINCT FROM lag(signup_date) OVER w)
         OR (location IS DISTINCT FROM lag(location) OVER w) AS changed
  FROM student_loads
  WINDOW w AS (PARTITION BY student_id ORDER BY stamp, filename)
),
silver_students AS (
  SELECT student_id, name, email, signup_date, location, load_time AS start_date,
         coalesce(lead(load_time) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS end_date,
         lead(true) OVER w IS NULL AS is_current
  FROM student_changes
  WHERE k = 1 OR changed
  WINDOW w AS (PARTITION BY student_id ORDER BY stamp, filename)
),
course_loads AS (
  SELECT course_id, course_name, category, instructor, {LAUNCH_DATE_CASE} AS launch_date, course_duration,
         {STAMP} AS stamp, filename
  FROM (SELECT *, row_number() OVER (PARTITION BY filename, course_id
                    ORDER BY course_name DESC NULLS LAST, category DESC NULLS LAST, instructor DESC NULLS LAST,
                             launch_date DESC NULLS LAST, course_duration DESC NULLS LAST) AS rn
        FROM bronze_courses)
  WHERE rn = 1
),
course_changes AS (
  SELECT *, row_number() OVER w AS k,
         (course_name IS DISTINCT FROM lag(course_name) OVER w) OR (category IS DISTINCT FROM lag(category) OVER w)
         OR (instructor IS DISTINCT FROM lag(instructor) OVER w)
         OR (launch_date IS DISTINCT FROM lag(launch_date) OVER w)
         OR (course_duration IS DISTINCT FROM lag(course_duration) OVER w) AS changed
  FROM course_loads
  WINDOW w AS (PARTITION BY course_id ORDER BY stamp, filename)
),
silver_courses AS (
  SELECT course_id, course_name, category, instructor, launch_date, course_duration,
         lead(true) OVER w IS NULL AS is_current
  FROM course_changes
  WHERE k = 1 OR changed
  WINDOW w AS (PARTITION BY course_id ORDER BY stamp, filename)
),
dim_student AS (
  SELECT student_id, name, email, signup_date, location, true AS student_is_current
  FROM silver_students WHERE is_current
),
dim_course AS (
  SELECT course_id, course_name, category, instructor, launch_date, course_duration, true AS course_is_current
  FROM silver_courses WHERE is_current
),
fact_enrollment AS (
  SELECT enrollment_id, student_id, course_id, enrollment_date, true AS enroll_is_current
  FROM (SELECT *, row_number() OVER (PARTITION BY enrollment_id
                    ORDER BY student_id NULLS LAST, course_id NULLS LAST) AS rn
        FROM silver_enrollments WHERE is_current)
  WHERE rn = 1
),
fact_engagement_summary AS (
  SELECT student_id, course_id, total_time_spent, activity_count, total_time_spent * activity_count AS engagement_score,
         last_activity, days_inactive,
         CASE WHEN days_inactive > 365 THEN 'At-Risk' ELSE 'Active' END AS status
  FROM (SELECT a.student_id, a.course_id, CAST(sum(a.duration_min) AS BIGINT) AS total_time_spent,
               count(*) AS activity_count, max(a."timestamp") AS last_activity,
               CAST(date_diff('day', CAST(max(a."timestamp") AS DATE), DATE '2025-07-01') AS INTEGER) AS days_inactive
        FROM silver_activities a
        JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id
        GROUP BY a.student_id, a.course_id)
),
enriched_activity AS (
  SELECT a.log_id, a.student_id, a.course_id, a."timestamp", a.duration_min, s.name, s.location, c.course_name,
         c.category, c.instructor, c.course_duration
  FROM silver_activities a
  JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id
  LEFT JOIN dim_student s ON a.student_id = s.student_id
  LEFT JOIN dim_course c ON a.course_id = c.course_id
),
student_profile AS (
  SELECT s.student_id, s.name, s.email, s.location, s.signup_date, c.course_name, c.category, c.instructor,
         c.course_duration, e.enrollment_id, e.enrollment_date, f.total_time_spent, f.activity_count,
         f.engagement_score, f.last_activity, f.days_inactive, f.status
  FROM dim_student s
  LEFT JOIN fact_enrollment e ON s.student_id = e.student_id
  LEFT JOIN dim_course c ON e.course_id = c.course_id
  LEFT JOIN fact_engagement_summary f ON s.student_id = f.student_id AND e.course_id = f.course_id
),
student_engagement AS (
  SELECT f.student_id, s.name, s.email, s.location, f.course_id, c.course_name, c.category, c.instructor,
         c.course_duration, f.total_time_spent, f.activity_count, f.engagement_score, f.days_inactive, f.status
  FROM fact_engagement_summary f
  JOIN dim_student s ON f.student_id = s.student_id
  JOIN dim_course c ON f.course_id = c.course_id
),
instructor_courses AS (
  SELECT c.instructor, c.course_name, c.category, count(DISTINCT f.student_id) AS total_students,
         avg(f.engagement_score) AS avg_engagement_score, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent,
         CAST(sum(f.activity_count) AS BIGINT) AS activity_count
  FROM dim_course c LEFT JOIN fact_engagement_summary f ON c.course_id = f.course_id
  GROUP BY c.instructor, c.course_name, c.category
)
"""
