"""Plain-SQL statements (DuckDB dialect) of the standardised tables and the
analytics tables, used by the tests as an independent statement of what the
Spark jobs return.  Active service days are counted here by enumerating the
dates of each range, not by the closed form the Spark code uses.
"""

from __future__ import annotations

_NUM = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _num(x: str) -> str:
    return f"(case when regexp_full_match(trim({x}), {_NUM}) then try_cast(trim({x}) as double) end)"


def _whole(x: str, t: str = "integer") -> str:
    n = _num(x)
    return f"(case when {n} = floor({n}) then try_cast({n} as {t}) end)"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _date(x: str) -> str:
    return rf"(case when regexp_full_match({x}, '\d{{8}}') then cast(try_strptime({x}, '%Y%m%d') as date) end)"


def _secs(x: str) -> str:
    parts = [f"trim(split_part({x}, ':', {i}))" for i in (1, 2, 3)]
    ok = " and ".join(rf"regexp_full_match({p}, '[+-]?\d+')" for p in parts)
    val = " + ".join(f"try_cast({p} as bigint) * {m}" for p, m in zip(parts, (3600, 60, 1)))
    return f"(case when len(string_split({x}, ':')) = 3 and {ok} then {val} end)"


_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

SILVER_CTES = f"""
cur as (
  select operator, max(ingestion_date) as ingestion_date from (
    select operator, ingestion_date from agency union all select operator, ingestion_date from stops
    union all select operator, ingestion_date from routes union all select operator, ingestion_date from trips
    union all select operator, ingestion_date from stop_times union all select operator, ingestion_date from calendar
    union all select operator, ingestion_date from calendar_dates union all select operator, ingestion_date from shapes
  ) group by operator),
s_agency as (
  select operator, ingestion_date, coalesce({_strip('agency_id')}, '') agency_id, {_strip('agency_name')} agency_name,
         coalesce(agency_url, '') agency_url, coalesce(agency_timezone, 'Europe/Dublin') agency_timezone,
         coalesce(agency_lang, 'en') agency_lang, coalesce(agency_phone, '') agency_phone, src_line
  from agency
  qualify row_number() over (partition by operator, ingestion_date, coalesce({_strip('agency_id')}, '') order by src_line) = 1),
s_stops as (
  select operator, ingestion_date, coalesce({_strip('stop_id')}, '') stop_id, coalesce(stop_code, '') stop_code,
         coalesce({_strip('stop_name')}, '') stop_name, coalesce(stop_desc, '') stop_desc,
         {_num('stop_lat')} stop_lat, {_num('stop_lon')} stop_lon, src_line
  from stops
  qualify row_number() over (partition by operator, ingestion_date, coalesce({_strip('stop_id')}, '') order by src_line) = 1),
s_routes as (
  select operator, ingestion_date, coalesce({_strip('route_id')}, '') route_id, coalesce({_strip('agency_id')}, '') agency_id,
         coalesce(route_short_name, '') route_short_name, coalesce(route_long_name, '') route_long_name,
         coalesce(route_desc, '') route_desc, {_whole('route_type')} route_type, src_line
  from routes
  qualify row_number() over (partition by operator, ingestion_date, coalesce({_strip('route_id')}, '') order by src_line) = 1),
t_dir as (select operator, ingestion_date, count(direction_id) n_dir from trips group by operator, ingestion_date),
s_trips as (
  select t.operator, t.ingestion_date, coalesce({_strip('trip_id')}, '') trip_id, {_strip('route_id')} route_id,
         {_strip('service_id')} service_id, coalesce(trip_headsign, '') trip_headsign,
         case when d.n_dir = 0 then 0 else {_whole('direction_id')} end direction_id, coalesce(shape_id, '') shape_id, src_line
  from trips t join t_dir d on d.operator = t.operator and d.ingestion_date = t.ingestion_date
  qualify row_number() over (partition by t.operator, t.ingestion_date, coalesce({_strip('trip_id')}, '') order by src_line) = 1),
s_stop_times as (
  select operator, ingestion_date, src_line, {_strip('trip_id')} trip_id, {_strip('stop_id')} stop_id,
         {_whole('stop_sequence')} stop_sequence, {_strip('arrival_time')} arrival_time, {_strip('departure_time')} departure_time,
         {_secs(_strip('arrival_time'))} arrival_secs, {_secs(_strip('departure_time'))} departure_secs,
         coalesce(stop_headsign, '') stop_headsign, coalesce({_whole('pickup_type', 'tinyint')}, 0) pickup_type,
         coalesce({_whole('drop_off_type', 'tinyint')}, 0) drop_off_type
  from (select distinct on (operator, ingestion_date, src_line) * from stop_times)),
s_calendar as (
  select operator, ingestion_date, coalesce({_strip('service_id')}, '') service_id,
         {", ".join(f"coalesce({_whole(d)}, 0) {d}" for d in _DAYS)},
         {_date('start_date')} start_date, {_date('end_date')} end_date, src_line
  from calendar
  qualify row_number() over (partition by operator, ingestion_date, coalesce({_strip('service_id')}, '') order by src_line) = 1),
active as (
  select c.*, (select count(*) from range(c.start_date, c.end_date + interval 1 day, interval 1 day) r(d)
               where c.start_date <= c.end_date and (
                 (isodow(d) = 1 and c.monday = 1) or (isodow(d) = 2 and c.tuesday = 1) or (isodow(d) = 3 and c.wednesday = 1)
                 or (isodow(d) = 4 and c.thursday = 1) or (isodow(d) = 5 and c.friday = 1)
                 or (isodow(d) = 6 and c.saturday = 1) or (isodow(d) = 7 and c.sunday = 1))) as active_days
  from s_calendar c),
c_routes as (select r.* from s_routes r join cur using (operator, ingestion_date)),
c_trips as (select t.* from s_trips t join cur using (operator, ingestion_date)),
c_st as (select s.* from s_stop_times s join cur using (operator, ingestion_date)),
c_stops as (select s.* from s_stops s join cur using (operator, ingestion_date)),
c_agency as (select a.* from s_agency a join cur using (operator, ingestion_date)),
c_active as (select a.* from active a join cur using (operator, ingestion_date)),
c_enriched as (
  select st.*, t.route_id, t.service_id, t.direction_id
  from c_st st left join c_trips t on t.operator = st.operator and t.ingestion_date = st.ingestion_date and t.trip_id = st.trip_id)
"""

HOURLY_DEPARTURES_SQL = f"""
with {SILVER_CTES},
h as (select (({_whole("split_part(departure_time, ':', 1)", 'bigint')} % 24) + 24) % 24 as hour from c_st)
select cast(r.range as integer) as hour, cast(count(h.hour) as bigint) as departures
from range(24) r left join h on h.hour = r.range group by r.range
"""

CALENDAR_COVERAGE_SQL = f"""
with {SILVER_CTES}
select operator, service_id, {", ".join(_DAYS)}, strftime(start_date, '%Y%m%d') start_date, strftime(end_date, '%Y%m%d') end_date,
       cast(active_days as bigint) total_active_days
from c_active
"""

ROUTE_SUMMARY_SQL = f"""
with {SILVER_CTES},
trips_n as (select operator, ingestion_date, route_id, count(*) n from c_trips group by all),
stops_n as (select operator, ingestion_date, route_id, count(distinct stop_id) n from c_enriched where route_id is not null group by all),
days as (select x.operator, x.ingestion_date, x.route_id, sum(a.active_days) n
         from (select distinct operator, ingestion_date, route_id, service_id from c_trips) x
         join c_active a on a.operator = x.operator and a.ingestion_date = x.ingestion_date and a.service_id = x.service_id
         group by all)
select r.operator, r.route_id, coalesce(a.agency_name, r.agency_id) agency_name, r.route_short_name, r.route_long_name,
       cast(coalesce(r.route_type, 0) as integer) route_type, cast(coalesce(tn.n, 0) as bigint) total_trips,
       cast(coalesce(sn.n, 0) as bigint) total_stops, cast(coalesce(d.n, 0) as bigint) service_days
from c_routes r
left join c_agency a on a.operator = r.operator and a.ingestion_date = r.ingestion_date and a.agency_id = r.agency_id
left join trips_n tn on tn.operator = r.operator and tn.ingestion_date = r.ingestion_date and tn.route_id = r.route_id
left join stops_n sn on sn.operator = r.operator and sn.ingestion_date = r.ingestion_date and sn.route_id = r.route_id
left join days d on d.operator = r.operator and d.ingestion_date = r.ingestion_date and d.route_id = r.route_id
"""

STOP_ACTIVITY_SQL = f"""
with {SILVER_CTES},
agg as (select operator, ingestion_date, stop_id, count(departure_time) dep, count(distinct route_id) routes,
               count(*) filter (where regexp_full_match(split_part(departure_time, ':', 1), '\\d+')
                                 and try_cast(split_part(departure_time, ':', 1) as integer) in (7, 8, 17, 18)) peak
        from c_enriched group by all)
select s.operator, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, cast(coalesce(dep, 0) as bigint) total_departures,
       cast(coalesce(routes, 0) as bigint) unique_routes, cast(coalesce(peak, 0) as bigint) peak_hour_departures
from c_stops s left join agg a on a.operator = s.operator and a.ingestion_date = s.ingestion_date and a.stop_id = s.stop_id
"""

HEADWAY_ANALYSIS_SQL = f"""
with {SILVER_CTES},
g as (select operator, route_id, coalesce(direction_id, 0) direction_id, stop_id, departure_secs,
             departure_secs - lag(departure_secs) over (partition by operator, ingestion_date, route_id, coalesce(direction_id, 0), stop_id
                                                        order by departure_secs) gap
      from c_enriched where route_id is not null and stop_id is not null and departure_secs is not null)
select operator, route_id, cast(direction_id as integer) direction_id,
       cast(round_even(cast(sum(gap) as decimal(38, 9)) / (count(*) * 60), 1) as double) avg_headway_minutes,
       cast(round_even(cast(min(gap) as decimal(38, 9)) / 60, 1) as double) min_headway_minutes,
       cast(round_even(cast(max(gap) as decimal(38, 9)) / 60, 1) as double) max_headway_minutes
from g where gap > 0 group by operator, route_id, direction_id
"""

SILVER_STOPS_SQL = f"with {SILVER_CTES} select * from s_stops"
SILVER_STOP_TIMES_SQL = f"with {SILVER_CTES} select * from s_stop_times"
SILVER_TRIPS_SQL = f"with {SILVER_CTES} select * from s_trips"
SILVER_CALENDAR_SQL = f"with {SILVER_CTES} select operator, ingestion_date, service_id, {', '.join(_DAYS)}, start_date, end_date, src_line from s_calendar"

OPERATOR_SUMMARY_SQL = f"""
with {SILVER_CTES},
ra as (select operator, ingestion_date, agency_id, count(*) n from c_routes group by all),
tr as (select t.operator, t.ingestion_date, r.agency_id, t.service_id from c_trips t
       join c_routes r on r.operator = t.operator and r.ingestion_date = t.ingestion_date and r.route_id = t.route_id),
ta as (select operator, ingestion_date, agency_id, count(*) n from tr group by all),
da as (select x.operator, x.ingestion_date, x.agency_id, sum(a.active_days) n
       from (select distinct operator, ingestion_date, agency_id, service_id from tr) x
       join c_active a on a.operator = x.operator and a.ingestion_date = x.ingestion_date and a.service_id = x.service_id
       group by all)
select g.operator, g.agency_id, g.agency_name, cast(coalesce(ra.n, 0) as bigint) total_routes,
       cast(coalesce(ta.n, 0) as bigint) total_trips, cast(coalesce(da.n, 0) as bigint) service_days
from c_agency g
left join ra on ra.operator = g.operator and ra.ingestion_date = g.ingestion_date and ra.agency_id = g.agency_id
left join ta on ta.operator = g.operator and ta.ingestion_date = g.ingestion_date and ta.agency_id = g.agency_id
left join da on da.operator = g.operator and da.ingestion_date = g.ingestion_date and da.agency_id = g.agency_id
"""

ROUTE_SCHEDULE_TIMES_SQL = f"""
with {SILVER_CTES},
hm as (select e.operator, e.ingestion_date, e.route_id, e.departure_time, e.src_line,
              try_cast(trim(split_part(e.departure_time, ':', 1)) as bigint) * 3600
              + try_cast(trim(split_part(e.departure_time, ':', 2)) as bigint) * 60 as v
       from c_enriched e
       where e.route_id is not null and len(string_split(e.departure_time, ':')) >= 2
         and regexp_full_match(trim(split_part(e.departure_time, ':', 1)), '[+-]?\\d+')
         and regexp_full_match(trim(split_part(e.departure_time, ':', 2)), '[+-]?\\d+'))
select operator, route_id, arg_min(departure_time, (v, src_line)) first_departure,
       arg_max(departure_time, (v, -src_line)) last_departure
from hm where exists (select 1 from c_routes r where r.operator = hm.operator and r.ingestion_date = hm.ingestion_date
                       and r.route_id = hm.route_id)
group by operator, route_id
"""

SILVER_AGENCY_SQL = f"with {SILVER_CTES} select * from s_agency"
SILVER_ROUTES_SQL = f"with {SILVER_CTES} select * from s_routes"
SILVER_CALENDAR_DATES_SQL = f"""
select operator, ingestion_date, src_line, coalesce({_strip('service_id')}, '') service_id, {_date('date')} date,
       {_whole('exception_type')} exception_type
from (select distinct on (operator, ingestion_date, src_line) * from calendar_dates)
"""
SILVER_SHAPES_SQL = f"""
select operator, ingestion_date, src_line, coalesce({_strip('shape_id')}, '') shape_id,
       cast({_num('shape_pt_lat')} as float) shape_pt_lat, cast({_num('shape_pt_lon')} as float) shape_pt_lon,
       {_whole('shape_pt_sequence')} shape_pt_sequence
from (select distinct on (operator, ingestion_date, src_line) * from shapes)
"""
ENRICHED_STOP_TIMES_SQL = f"""
with {SILVER_CTES}
select st.operator, st.ingestion_date, st.src_line, st.trip_id, st.stop_id, st.stop_sequence, st.arrival_time,
       st.departure_time, st.arrival_secs, st.departure_secs, t.route_id, t.service_id, t.direction_id,
       r.route_short_name, r.route_type, s.stop_name, s.stop_lat, s.stop_lon
from s_stop_times st
left join s_trips t on t.operator = st.operator and t.ingestion_date = st.ingestion_date and t.trip_id = st.trip_id
left join s_routes r on r.operator = st.operator and r.ingestion_date = st.ingestion_date and r.route_id = t.route_id
left join s_stops s on s.operator = st.operator and s.ingestion_date = st.ingestion_date and s.stop_id = st.stop_id
"""
