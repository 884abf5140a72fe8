"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from helpers import assert_same, duck_rows, root_of, spark_rows
from idweave.plans import crosswalk_jobs, graph_jobs, sink_jobs, state_jobs, sync_jobs

CASES = [
    ("read_syncs", sync_jobs.read_syncs, sync_jobs.READ_SYNCS_SQL),
    ("filter_consent", sync_jobs.filter_consent, sync_jobs.FILTER_CONSENT_SQL),
    ("filter_id_spaces", sync_jobs.filter_id_spaces, sync_jobs.FILTER_ID_SPACES_SQL),
    ("exclude_blocked_ids", sync_jobs.exclude_blocked_ids, sync_jobs.EXCLUDE_BLOCKED_IDS_SQL),
    ("exclude_blocked_traffic", sync_jobs.exclude_blocked_traffic, sync_jobs.EXCLUDE_BLOCKED_TRAFFIC_SQL),
    ("sync_funnel", sync_jobs.sync_funnel, sync_jobs.SYNC_FUNNEL_SQL),
    ("sync_funnel_by_space", sync_jobs.sync_funnel_by_space, sync_jobs.SYNC_FUNNEL_BY_SPACE_SQL),
    ("sync_rejects", sync_jobs.sync_rejects, sync_jobs.SYNC_REJECTS_SQL),
    ("sync_ingest", sync_jobs.sync_ingest, sync_jobs.SYNC_INGEST_SQL),
    ("redelivered_syncs", sync_jobs.redelivered_syncs, sync_jobs.REDELIVERED_SYNCS_SQL),
    ("read_crosswalk", crosswalk_jobs.read_crosswalk, crosswalk_jobs.READ_CROSSWALK_SQL),
    ("type_crosswalk_ids", crosswalk_jobs.type_crosswalk_ids, crosswalk_jobs.TYPE_CROSSWALK_IDS_SQL),
    ("make_edges", crosswalk_jobs.make_edges, crosswalk_jobs.MAKE_EDGES_SQL),
    ("crosswalk_load", crosswalk_jobs.crosswalk_load, crosswalk_jobs.CROSSWALK_LOAD_SQL),
    ("crosswalk_load_report", crosswalk_jobs.crosswalk_load_report, crosswalk_jobs.CROSSWALK_LOAD_REPORT_SQL),
    ("crosswalk_load_resume", crosswalk_jobs.crosswalk_load_resume, crosswalk_jobs.CROSSWALK_LOAD_RESUME_SQL),
    ("late_sync_lag", sync_jobs.late_sync_lag, sync_jobs.LATE_SYNC_LAG_SQL),
    ("block_hub_candidates", sync_jobs.block_hub_candidates, sync_jobs.BLOCK_HUB_CANDIDATES_SQL),
    ("to_adjacency", graph_jobs.to_adjacency, graph_jobs.TO_ADJACENCY_SQL),
    ("apply_mutations", sink_jobs.apply_mutations, sink_jobs.APPLY_MUTATIONS_SQL),
    ("score_crosswalk", crosswalk_jobs.score_crosswalk, crosswalk_jobs.SCORE_CROSSWALK_SQL),
    ("normalize_ids", graph_jobs.normalize_ids, graph_jobs.NORMALIZE_IDS_SQL),
    ("symmetrize", graph_jobs.symmetrize, graph_jobs.SYMMETRIZE_SQL),
    ("combine_edges", graph_jobs.combine_edges, graph_jobs.COMBINE_EDGES_SQL),
    ("merge_state", graph_jobs.merge_state, graph_jobs.MERGE_STATE_SQL),
    ("retract_edges", graph_jobs.retract_edges, graph_jobs.RETRACT_EDGES_SQL),
    ("evict_hubs", graph_jobs.evict_hubs, graph_jobs.EVICT_HUBS_SQL),
    ("high_degree_vertices", graph_jobs.high_degree_vertices, graph_jobs.HIGH_DEGREE_VERTICES_SQL),
    ("space_pair_matrix", graph_jobs.space_pair_matrix, graph_jobs.SPACE_PAIR_MATRIX_SQL),
    ("apply_graph", graph_jobs.apply_graph, graph_jobs.APPLY_GRAPH_SQL),
    ("expire_vertices", graph_jobs.expire_vertices, graph_jobs.EXPIRE_VERTICES_SQL),
    ("restore_state", state_jobs.restore_state, state_jobs.RESTORE_STATE_SQL),
    ("audit_state", state_jobs.audit_state, state_jobs.AUDIT_STATE_SQL),
    ("vendor_contribution", state_jobs.vendor_contribution, state_jobs.VENDOR_CONTRIBUTION_SQL),
    ("diff_graph", state_jobs.diff_graph, state_jobs.DIFF_GRAPH_SQL),
    ("drop_blocked_vertices", state_jobs.drop_blocked_vertices, state_jobs.DROP_BLOCKED_VERTICES_SQL),
    ("novel_edges", state_jobs.novel_edges, state_jobs.NOVEL_EDGES_SQL),
    ("exchange_neighbors", state_jobs.exchange_neighbors, state_jobs.EXCHANGE_NEIGHBORS_SQL),
    ("compact_deltas", sink_jobs.compact_deltas, sink_jobs.COMPACT_DELTAS_SQL),
    ("plan_mutations", sink_jobs.plan_mutations, sink_jobs.PLAN_MUTATIONS_SQL),
    ("mutation_stats", sink_jobs.mutation_stats, sink_jobs.MUTATION_STATS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck_for, data, name, job, sql):
    got = spark_rows(job(spark, root_of(data)))
    want = duck_rows(duck_for(data), sql)
    assert sum(want.values()) > 0 or name in ("evict_hubs", "high_degree_vertices", "block_hub_candidates")
    assert_same(got, want)
