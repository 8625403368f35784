-- Every failed (line, rule) pair of the forty feed rules, written
-- independently of the Spark implementation as plain SQL (DuckDB dialect)
-- over the landed tables.  Reference date 2026-12-15.
with
ag as (select distinct on (operator, ingestion_date, src_line) * from agency),
s  as (select distinct on (operator, ingestion_date, src_line) * from stops),
r  as (select distinct on (operator, ingestion_date, src_line) * from routes),
t  as (select distinct on (operator, ingestion_date, src_line) * from trips),
st as (select distinct on (operator, ingestion_date, src_line) *,
         case when regexp_full_match(trim(stop_sequence), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(stop_sequence) as double) end as seq_n,
         case when len(string_split(arrival_time, ':')) = 3
               and regexp_full_match(trim(split_part(arrival_time, ':', 1)), '[+-]?\d+')
               and regexp_full_match(trim(split_part(arrival_time, ':', 2)), '[+-]?\d+')
               and regexp_full_match(trim(split_part(arrival_time, ':', 3)), '[+-]?\d+')
              then try_cast(trim(split_part(arrival_time, ':', 1)) as bigint) * 3600
                 + try_cast(trim(split_part(arrival_time, ':', 2)) as bigint) * 60
                 + try_cast(trim(split_part(arrival_time, ':', 3)) as bigint) end as arr_s,
         case when len(string_split(departure_time, ':')) = 3
               and regexp_full_match(trim(split_part(departure_time, ':', 1)), '[+-]?\d+')
               and regexp_full_match(trim(split_part(departure_time, ':', 2)), '[+-]?\d+')
               and regexp_full_match(trim(split_part(departure_time, ':', 3)), '[+-]?\d+')
              then try_cast(trim(split_part(departure_time, ':', 1)) as bigint) * 3600
                 + try_cast(trim(split_part(departure_time, ':', 2)) as bigint) * 60
                 + try_cast(trim(split_part(departure_time, ':', 3)) as bigint) end as dep_s
       from stop_times),
c  as (select distinct on (operator, ingestion_date, src_line) *,
         case when regexp_full_match(start_date, '\d{8}') then cast(try_strptime(start_date, '%Y%m%d') as date) end as sd,
         case when regexp_full_match(end_date, '\d{8}') then cast(try_strptime(end_date, '%Y%m%d') as date) end as ed
       from calendar),
cd as (select distinct on (operator, ingestion_date, src_line) *,
         case when regexp_full_match(date, '\d{8}') then cast(try_strptime(date, '%Y%m%d') as date) end as d
       from calendar_dates),
sh as (select distinct on (operator, ingestion_date, src_line) *,
         case when regexp_full_match(trim(shape_pt_sequence), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(shape_pt_sequence) as double) end as seq_n,
         case when regexp_full_match(trim(shape_pt_lat), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(shape_pt_lat) as double) end as lat_n,
         case when regexp_full_match(trim(shape_pt_lon), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(shape_pt_lon) as double) end as lon_n
       from shapes),
stn as (select *,
         case when regexp_full_match(trim(stop_lat), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(stop_lat) as double) end as lat_n,
         case when regexp_full_match(trim(stop_lon), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(stop_lon) as double) end as lon_n
        from s),
rn as (select *,
         case when regexp_full_match(trim(route_type), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              then try_cast(trim(route_type) as double) end as rt_n
       from r),
st_ord as (select *,
         lag(departure_time) over (partition by operator, ingestion_date, trip_id order by seq_n asc nulls last, src_line) as prev_dep,
         lag(seq_n) over (partition by operator, ingestion_date, trip_id order by seq_n asc nulls last, src_line) as prev_seq,
         count(*) over (partition by operator, ingestion_date, trip_id) as trip_lines
       from st),
bad_trip_seq as (select distinct operator, ingestion_date, trip_id from st where seq_n is not null
                 group by operator, ingestion_date, trip_id, seq_n having count(*) > 1),
bad_trip_dep as (select distinct operator, ingestion_date, trip_id from st_ord where departure_time = prev_dep),
sh_ord as (select *,
         lag(seq_n) over (partition by operator, ingestion_date, shape_id order by seq_n asc nulls last, src_line) as prev_seq,
         lag(lat_n) over (partition by operator, ingestion_date, shape_id order by seq_n asc nulls last, src_line) as prev_lat,
         lag(lon_n) over (partition by operator, ingestion_date, shape_id order by seq_n asc nulls last, src_line) as prev_lon
       from sh),
bad_shape_seq as (select distinct operator, ingestion_date, shape_id from sh where seq_n is not null
                  group by operator, ingestion_date, shape_id, seq_n having count(*) > 1),
bad_shape_pt as (select distinct operator, ingestion_date, shape_id from sh_ord where lat_n = prev_lat and lon_n = prev_lon),
v as (
  select 'stops' tn, operator, ingestion_date, src_line, 'STOP-001' rule_code, 'CRITICAL' severity from stn where stop_id is null or trim(stop_id) = ''
  union all select 'stops', operator, ingestion_date, src_line, 'STOP-002', 'CRITICAL' from stn where stop_lat is null or stop_lon is null
  union all select 'stops', operator, ingestion_date, src_line, 'STOP-003', 'CRITICAL' from stn where lat_n < 51.2 or lat_n > 55.5
  union all select 'stops', operator, ingestion_date, src_line, 'STOP-004', 'CRITICAL' from stn where lon_n < -10.7 or lon_n > -5.9
  union all select 'stops', operator, ingestion_date, src_line, 'STOP-005', 'WARNING' from stn where stop_name is null or trim(stop_name) = ''
  union all select 'stops', a.operator, a.ingestion_date, a.src_line, 'STOP-006', 'WARNING' from stn a
    where exists (select 1 from s b where b.operator = a.operator and b.ingestion_date = a.ingestion_date
                  and b.stop_id is not distinct from a.stop_id and b.src_line <> a.src_line)
  union all select 'stops', operator, ingestion_date, src_line, 'STOP-007', 'INFO' from stn where regexp_matches(stop_name, '[^\x00-\x7F]')
  union all select 'stops', a.operator, a.ingestion_date, a.src_line, 'REF-004', 'WARNING' from stn a
    where not exists (select 1 from stop_times b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.stop_id = a.stop_id)
  union all select 'routes', operator, ingestion_date, src_line, 'ROUTE-001', 'CRITICAL' from rn where route_id is null or trim(route_id) = ''
  union all select 'routes', a.operator, a.ingestion_date, a.src_line, 'ROUTE-002', 'CRITICAL' from rn a
    where case when exists (select 1 from agency b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
               then not exists (select 1 from agency b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.agency_id = a.agency_id)
               else a.agency_id is null or trim(a.agency_id) = '' end
  union all select 'routes', operator, ingestion_date, src_line, 'ROUTE-003', 'WARNING' from rn
    where (route_short_name is null or trim(route_short_name) = '') and (route_long_name is null or trim(route_long_name) = '')
  union all select 'routes', operator, ingestion_date, src_line, 'ROUTE-004', 'WARNING' from rn
    where rt_n is null or rt_n not in (0, 1, 2, 3, 4, 5, 6, 7, 11, 12)
  union all select 'routes', a.operator, a.ingestion_date, a.src_line, 'ROUTE-005', 'INFO' from rn a
    where a.agency_id is not null and a.route_short_name is not null
      and exists (select 1 from r b where b.operator = a.operator and b.ingestion_date = a.ingestion_date
                  and b.agency_id = a.agency_id and b.route_short_name = a.route_short_name and b.src_line < a.src_line)
  union all select 'routes', a.operator, a.ingestion_date, a.src_line, 'REF-001', 'CRITICAL' from rn a
    where exists (select 1 from agency b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not exists (select 1 from agency b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.agency_id = a.agency_id)
  union all select 'routes', a.operator, a.ingestion_date, a.src_line, 'REF-003', 'WARNING' from rn a
    where not exists (select 1 from trips b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.route_id = a.route_id)
  union all select 'trips', operator, ingestion_date, src_line, 'TRIP-001', 'CRITICAL' from t where trip_id is null or trim(trip_id) = ''
  union all select 'trips', a.operator, a.ingestion_date, a.src_line, 'TRIP-002', 'CRITICAL' from t a
    where exists (select 1 from routes b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not exists (select 1 from routes b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.route_id = a.route_id)
  union all select 'trips', a.operator, a.ingestion_date, a.src_line, 'TRIP-003', 'CRITICAL' from t a
    where (exists (select 1 from calendar b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
           or exists (select 1 from calendar_dates b where b.operator = a.operator and b.ingestion_date = a.ingestion_date))
      and not exists (select 1 from calendar b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.service_id = a.service_id)
      and not exists (select 1 from calendar_dates b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.service_id = a.service_id)
  union all select 'trips', a.operator, a.ingestion_date, a.src_line, 'TRIP-004', 'WARNING' from t a
    where exists (select 1 from shapes b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not (a.shape_id is null or trim(a.shape_id) = '')
      and not exists (select 1 from shapes b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.shape_id = a.shape_id)
  union all select 'trips', operator, ingestion_date, src_line, 'TRIP-005', 'INFO' from t
    where case when regexp_full_match(trim(direction_id), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               then try_cast(trim(direction_id) as double) end not in (0, 1)
  union all select 'stop_times', a.operator, a.ingestion_date, a.src_line, x.code, 'CRITICAL' from st a, (values ('ST-001'), ('REF-002')) x(code)
    where exists (select 1 from trips b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not exists (select 1 from trips b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.trip_id = a.trip_id)
  union all select 'stop_times', a.operator, a.ingestion_date, a.src_line, 'ST-002', 'CRITICAL' from st a
    where exists (select 1 from stops b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not exists (select 1 from stops b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.stop_id = a.stop_id)
  union all select 'stop_times', operator, ingestion_date, src_line, 'ST-003', 'CRITICAL' from st where arrival_time is null or departure_time is null
  union all select 'stop_times', operator, ingestion_date, src_line, 'ST-004', 'CRITICAL' from st where dep_s < arr_s
  union all select 'stop_times', operator, ingestion_date, src_line, 'ST-005', 'WARNING' from st
    where (regexp_full_match(trim(split_part(arrival_time, ':', 1)), '[+-]?\d+') and try_cast(trim(split_part(arrival_time, ':', 1)) as bigint) > 29)
       or (regexp_full_match(trim(split_part(departure_time, ':', 1)), '[+-]?\d+') and try_cast(trim(split_part(departure_time, ':', 1)) as bigint) > 29)
  union all select 'stop_times', a.operator, a.ingestion_date, a.src_line, 'ST-006', 'WARNING' from st a
    join bad_trip_seq b on b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.trip_id = a.trip_id
  union all select 'stop_times', a.operator, a.ingestion_date, a.src_line, 'ST-007', 'INFO' from st a
    join bad_trip_dep b on b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.trip_id = a.trip_id
  union all select 'stop_times', operator, ingestion_date, src_line, 'ST-008', 'INFO' from st_ord where trip_lines = 1
  union all select 'calendar', operator, ingestion_date, src_line, 'CAL-001', 'CRITICAL' from c where service_id is null or trim(service_id) = ''
  union all select 'calendar', operator, ingestion_date, src_line, 'CAL-002', 'CRITICAL' from c where sd > ed
  union all select 'calendar', operator, ingestion_date, src_line, 'CAL-003', 'WARNING' from c
    where coalesce(case when regexp_full_match(trim(monday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(monday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(tuesday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(tuesday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(wednesday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(wednesday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(thursday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(thursday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(friday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(friday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(saturday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(saturday) as double) end = 0, false)
      and coalesce(case when regexp_full_match(trim(sunday), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then try_cast(trim(sunday) as double) end = 0, false)
  union all select 'calendar', operator, ingestion_date, src_line, 'CAL-004', 'WARNING' from c where ed < date '2026-12-15'
  union all select 'calendar', operator, ingestion_date, src_line, 'CAL-005', 'INFO' from c where ed - sd > 366
  union all select 'calendar_dates', operator, ingestion_date, src_line, 'CD-001', 'WARNING' from cd
    where case when regexp_full_match(trim(exception_type), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               then try_cast(trim(exception_type) as double) end not in (1, 2)
  union all select 'calendar_dates', a.operator, a.ingestion_date, a.src_line, 'CD-002', 'WARNING' from cd a
    where exists (select 1 from c b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.service_id = a.service_id
                  and b.sd is not null and b.ed is not null and (a.d < b.sd or a.d > b.ed))
  union all select 'shapes', a.operator, a.ingestion_date, a.src_line, 'SHP-001', 'WARNING' from sh a
    where exists (select 1 from trips b where b.operator = a.operator and b.ingestion_date = a.ingestion_date)
      and not exists (select 1 from trips b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.shape_id = a.shape_id)
  union all select 'shapes', a.operator, a.ingestion_date, a.src_line, 'SHP-002', 'WARNING' from sh a
    join bad_shape_seq b on b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.shape_id = a.shape_id
  union all select 'shapes', a.operator, a.ingestion_date, a.src_line, 'SHP-003', 'WARNING' from sh a
    join bad_shape_pt b on b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.shape_id = a.shape_id
  union all select 'agency', a.operator, a.ingestion_date, a.src_line, 'REF-005', 'INFO' from ag a
    where not exists (select 1 from routes b where b.operator = a.operator and b.ingestion_date = a.ingestion_date and b.agency_id = a.agency_id)
)
select tn as table_name, operator, ingestion_date, src_line, rule_code, severity from v
