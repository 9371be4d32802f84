"""Every query with a stated result compared with its DuckDB SQL, on two data sets."""

import pytest

from tagatlas.plans import (
    count_queries as cq, index_queries as iq, line_queries as lq, mining_queries as mq, photo_queries as pq,
    region_queries as rq, text_queries as tq, travel_queries as vq,
)
from tests.helpers import assert_matches_sql, tables_dir

CASES = {
    "top_tags_by_country": (pq.top_tags_by_country, pq.TOP_TAGS_BY_COUNTRY_SQL),
    "top_tags_staged": (pq.top_tags_staged, pq.TOP_TAGS_STAGED_SQL),
    "project_geotags": (pq.project_geotags, pq.PROJECT_GEOTAGS_SQL),
    "bbox_filter": (pq.bbox_filter, pq.BBOX_FILTER_SQL),
    "explode_tags": (pq.explode_tags, pq.EXPLODE_TAGS_SQL),
    "box_join": (pq.box_join, pq.BOX_JOIN_SQL),
    "reverse_geocode": (pq.reverse_geocode, pq.REVERSE_GEOCODE_SQL),
    "drop_unlocated": (pq.drop_unlocated, pq.DROP_UNLOCATED_SQL),
    "tag_counts": (pq.tag_counts_by_country, pq.TAG_COUNTS_SQL),
    "tag_country_spread": (pq.tag_country_spread, pq.TAG_COUNTRY_SPREAD_SQL),
    "top_machine_tags_by_country": (pq.top_machine_tags_by_country, pq.TOP_MACHINE_TAGS_BY_COUNTRY_SQL),
    "top_tags_by_country_and_media": (pq.top_tags_by_country_and_media, pq.TOP_TAGS_BY_COUNTRY_AND_MEDIA_SQL),
    "top_tags_by_country_year": (pq.top_tags_by_country_year, pq.TOP_TAGS_BY_COUNTRY_YEAR_SQL),
    "top_tags_per_user": (pq.top_tags_per_user, pq.TOP_TAGS_PER_USER_SQL),
    "bulk_uploaders_by_country": (pq.bulk_uploaders_by_country, pq.BULK_UPLOADERS_BY_COUNTRY_SQL),
    "tag_home_countries": (pq.tag_home_countries, pq.TAG_HOME_COUNTRIES_SQL),
    "top_tags_by_country_month": (pq.top_tags_by_country_month, pq.TOP_TAGS_BY_COUNTRY_MONTH_SQL),
    "photos_per_country": (pq.photos_per_country, pq.PHOTOS_PER_COUNTRY_SQL),
    "photo_cube": (pq.photo_cube, pq.PHOTO_CUBE_SQL),
    "unlocated_photos": (pq.unlocated_photos, pq.UNLOCATED_PHOTOS_SQL),
    "ambiguous_locations": (pq.ambiguous_locations, pq.AMBIGUOUS_LOCATIONS_SQL),
    "region_hit_counts": (pq.region_hit_counts, pq.REGION_HIT_COUNTS_SQL),
    "repeated_photo_records": (pq.repeated_photo_records, pq.REPEATED_PHOTO_RECORDS_SQL),
    "user_home_country": (pq.user_home_country, pq.USER_HOME_COUNTRY_SQL),
    "distinctive_tags_by_country": (pq.distinctive_tags_by_country, pq.DISTINCTIVE_TAGS_BY_COUNTRY_SQL),
    "tag_trends_since": (pq.tag_trends_since, pq.TAG_TRENDS_SINCE_SQL),
    "photo_map_tiles": (vq.photo_map_tiles, vq.PHOTO_MAP_TILES_SQL),
    "travel_flows": (vq.travel_flows, vq.TRAVEL_FLOWS_SQL),
    "file_keywords": (iq.file_keywords, iq.FILE_KEYWORDS_SQL),
    "word_index": (iq.word_index, iq.WORD_INDEX_SQL),
    "photo_scan": (lq.photo_scan, lq.PHOTO_SCAN_SQL),
    "photo_line_quarantine": (lq.photo_line_quarantine, lq.PHOTO_LINE_QUARANTINE_SQL),
    "locate_photo_lines": (lq.locate_photo_lines, lq.LOCATE_PHOTO_LINES_SQL),
    "photo_table_upsert": (lq.photo_table_upsert, lq.PHOTO_TABLE_UPSERT_SQL),
    "top_tags_job": (lq.top_tags_from_lines, lq.LINE_TOP_TAGS_SQL),
    "top_tags_staged_job": (lq.top_tags_staged_from_lines, lq.LINE_TOP_TAGS_SQL),
    "word_count": (tq.word_count, tq.WORD_COUNT_SQL),
    "tokenize_words": (tq.tokenize_words, tq.TOKENIZE_WORDS_SQL),
    "top_words": (tq.top_words, tq.TOP_WORDS_SQL),
    "document_word_count": (tq.document_word_count, tq.DOCUMENT_WORD_COUNT_SQL),
    "word_count_job": (tq.word_count_report, tq.WORD_COUNT_SQL),
    "merge_counts": (cq.merge_counts, cq.MERGE_COUNTS_SQL),
    "sort_by_key": (cq.sort_by_key, cq.SORT_BY_KEY_SQL),
    "top_tags_from_saved_counts": (cq.top_tags_from_saved_counts, cq.TOP_TAGS_FROM_SAVED_COUNTS_SQL),
    "counts_checkpoint": (cq.counts_checkpoint, cq.COUNTS_CHECKPOINT_SQL),
    "kv_text_sink": (cq.kv_text_sink, cq.KV_TEXT_SINK_SQL),
    "region_lookup": (cq.region_lookup, cq.REGION_LOOKUP_SQL),
    "tag_counts_upsert": (cq.tag_counts_upsert, cq.TAG_COUNTS_UPSERT_SQL),
    "region_box_audit": (rq.region_box_audit, rq.REGION_BOX_AUDIT_SQL),
    "tag_association_rules": (mq.tag_association_rules, mq.TAG_ASSOCIATION_RULES_SQL),
    "tag_themes": (mq.tag_themes, mq.TAG_THEMES_SQL),
    "nearest_photos": (vq.nearest_photos, vq.NEAREST_PHOTOS_SQL),
    "tag_spellings": (mq.tag_spellings, mq.TAG_SPELLINGS_SQL),
    "photo_visits": (vq.photo_visits, vq.PHOTO_VISITS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = tables_dir(scale)
    assert_matches_sql(fn(spark, folder), folder, sql)
