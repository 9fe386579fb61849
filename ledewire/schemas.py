"""Schema definitions for the headline log, world events and stored tables."""

HEADLINE_COLUMNS = ("source", "title", "url", "ts")
HEADLINE_SCHEMA = "source string, title string, url string, ts timestamp"

# The 61 world event columns, in export file order.
EVENT_COLUMNS = tuple("""
    globaleventid sqldate monthyear eventyear fractiondate
    actor1code actor1name actor1countrycode actor1knowngroupcode actor1ethniccode
    actor1religion1code actor1religion2code actor1type1code actor1type2code actor1type3code
    actor2code actor2name actor2countrycode actor2knowngroupcode actor2ethniccode
    actor2religion1code actor2religion2code actor2type1code actor2type2code actor2type3code
    isrootevent eventcode eventbasecode eventrootcode quadclass
    goldsteinscale nummentions numsources numarticles avgtone
    actor1geo_type actor1geo_fullname actor1geo_countrycode actor1geo_adm1code actor1geo_adm2code
    actor1geo_lat actor1geo_long actor1geo_featureid
    actor2geo_type actor2geo_fullname actor2geo_countrycode actor2geo_adm1code actor2geo_adm2code
    actor2geo_lat actor2geo_long actor2geo_featureid
    actiongeo_type actiongeo_fullname actiongeo_countrycode actiongeo_adm1code actiongeo_adm2code
    actiongeo_lat actiongeo_long actiongeo_featureid
    dateadded sourceurl
    """.split())
EVENT_SCHEMA = ", ".join(f"{column} string" for column in EVENT_COLUMNS)

TABLE_SCHEMAS = {
    "feed_registry": "source string, url string",
    "feed_polls": (
        "poll_id bigint, tick bigint, url string, fetched_at timestamp, error string, body string"
    ),
    "log_lines": "line_id bigint, file_name string, line string",
    "headlines": f"{HEADLINE_SCHEMA}, polled_at timestamp",
    "export_manifests": "manifest_id bigint, fetched_at timestamp, body string",
    "export_archives": "url string, published_at timestamp, content binary",
    "world_events": EVENT_SCHEMA,
    "keyword_lists": "list_id bigint, asked_at timestamp, keywords array<string>",
    "model_replies": "list_id bigint, status int, elapsed_ms int, body string",
}
