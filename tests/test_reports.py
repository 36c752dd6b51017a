"""Check reports that have no SQL equivalent against brute-force reference implementations."""

from collections import Counter, defaultdict

import pytest

from company_sync.queries import backlog
from company_sync.queries.statements import build_statement
from company_sync.queries.trial import Sandbox
from company_sync.reports.backlog import build_fix_plan
from tests.brute_force import greedy_fix_plan, connected_component_labels
from tests.one_by_one import INTERNAL_KEY, NUMBER_KEY, find_matching_rows
from tests.support import Companies, to_multiset, internal_key, run_duckdb_query


@pytest.fixture(params=["tangle", "sample"])
def folder(request, tangle_folder, samples):
    return tangle_folder if request.param == "tangle" else str(samples / "sf0.001")


def get_sql_rows(statement_name, data_dir):
    columns, rows = run_duckdb_query(build_statement(statement_name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def test_dependency_groups_match_connected_components(spark, folder):
    links, lot_lines, lots = (
        get_sql_rows(name, folder)
        for name in ("b_order_doc_link", "b_lot_line", "a_lot")
    )
    edges, first_document_by_dependency = [], {}
    for header in get_sql_rows("pending_headers", folder):
        document_key = (header["n_comp"], header["talonario"])
        dependencies = [
            (link["talon_ped"], link["nro_pedido"])
            for link in find_matching_rows(links, header, NUMBER_KEY)
        ]
        lot_movements = find_matching_rows(lot_lines, header, INTERNAL_KEY)
        dependencies += [
            (row["n_partida"],)
            for row in lot_movements
            if not find_matching_rows(lots, row, ["n_partida"])
        ]
        edges.append((document_key, document_key))
        edges += [
            (
                document_key,
                first_document_by_dependency.setdefault(dependency, document_key),
            )
            for dependency in dependencies
            if None not in dependency
        ]
    roots = connected_component_labels(edges)
    component_sizes = Counter(roots.values())

    assert 1 < len(component_sizes) < len(roots)
    expected = [
        (book, number, "REM", *root, component_sizes[root])
        for (number, book), root in roots.items()
    ]
    assert to_multiset(
        backlog.document_dependency_groups(spark, folder)
    ) == to_multiset(expected)


def test_fix_plan_matches_greedy_reference(spark, folder):
    blockers_by_document = defaultdict(set)
    for row in run_duckdb_query(build_statement("document_blockers"), folder)[1]:
        blockers_by_document[row[:3]].add(row[3:])
    assert sorted(
        to_multiset(backlog.master_fix_plan(spark, folder))
    ) == greedy_fix_plan(blockers_by_document, 10)


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (2, [("Z", 0, 2), ("W", 0, 2)]),
        (6, [("Z", 0, 2), ("W", 0, 2), ("X", 1, 1), ("Y", 0, 1), ("YY", 1, 0)]),
    ],
)
def test_fix_plan_continues_past_steps_that_unblock_no_documents(
    spark, tmp_path, steps, expected
):
    companies = Companies().with_masters().note(1, article="Z").note(2, article="Z")
    for line_id, (number, article) in enumerate(
        [(1, "W"), (1, "X"), (2, "Y"), (2, "YY")], 10
    ):
        companies.add(
            "B",
            "doc_line",
            id_sta20=line_id,
            cod_articu=article,
            cod_deposi="01",
            **internal_key(number)
        )
    fix_plan = build_fix_plan(
        Sandbox(spark, companies.write(tmp_path)).plan, steps
    ).collect()
    assert [
        (row.item, row.n_released, row.n_still_blocked) for row in fix_plan
    ] == expected


@pytest.mark.parametrize(
    "query", [backlog.master_fix_plan, backlog.document_dependency_groups]
)
def test_report_is_empty_without_pending_documents(spark, tmp_path, query):
    assert query(spark, Companies().write(tmp_path)).isEmpty()
