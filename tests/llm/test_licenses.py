from random import Random
from textwrap import fill

from laketier.llm.license_texts import LICENSE_NOTICES, get_standard_templates
from laketier.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, prose
from tests.support import records


def run_license_scan(spark, texts, **options):
    return records(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options).orderBy(
            "doc_id"
        )
    )


def test_distinguishes_similar_licenses_embedded_in_text(spark):
    random = Random(1)
    templates = get_standard_templates() * 3
    texts = [
        f"{prose(random, random.randrange(90))}\n{fill(notice, 60, subsequent_indent='# ')}"
        f"\n{prose(random, random.randrange(90))}"
        for _, notice in templates
    ]
    assert [row["licenses"] for row in run_license_scan(spark, texts)] == [
        [name] for name, _ in templates
    ]


def test_reports_wording_differences_and_rejects_material_changes(spark):
    # These modified notices are synthetic.
    reworded = LICENSE_NOTICES["MIT"].replace("any person", "anyone")
    restricted = LICENSE_NOTICES["MIT"].replace("and/or sell", "but not sell")
    newer_version = LICENSE_NOTICES["GPL-3.0"].replace("version 3", "version 4")
    rows = run_license_scan(
        spark,
        [reworded, restricted, newer_version, "Not released under the MIT License."],
    )
    findings = [row["license_findings"][0] for row in rows]

    assert [row["licenses"] for row in rows] == [["MIT"], [], [], []]
    assert (findings[0]["missing"], findings[0]["added"]) == (
        ["any", "person"],
        ["anyone"],
    )
    assert (findings[1]["missing"], findings[1]["added"]) == (
        ["and", "or"],
        ["but", "not"],
    )
    assert findings[2]["added"] == ["4"]


def test_lgpl_is_not_misclassified_as_gpl(spark):
    notice = LICENSE_NOTICES["GPL-2.0"].replace("GNU General", "GNU Library General")
    assert run_license_scan(spark, [notice])[0]["licenses"] == ["LGPL-2.0"]
    assert not run_license_scan(
        spark, [notice], templates=[("GPL-2.0", LICENSE_NOTICES["GPL-2.0"])]
    )[0]["licenses"]


def test_finds_all_notices_and_their_offsets_in_long_text(spark):
    filler = "a license to fish. " * 700
    text = f"é{filler}All Rights Reserved. Also under CC BY-NC 4.0.{filler}{LICENSE_NOTICES['ISC']}"
    (row,) = run_license_scan(spark, [text])
    assert row["licenses"] == ["CC-BY-NC-4.0", "ISC", "LicenseRef-All-Rights-Reserved"]
    assert [
        text[finding["start"] : finding["end"]] for finding in row["license_findings"]
    ] == [
        "All Rights Reserved",
        "under CC BY-NC 4.0",
        LICENSE_NOTICES["ISC"].removesuffix("."),
    ]


def test_texts_without_license_notice_have_no_findings(spark):
    texts = [None, "", "She lost her driving licence under the bed.", "copyright"]
    assert [row["license_findings"] for row in run_license_scan(spark, texts)] == [
        []
    ] * 4


def test_supports_custom_templates(spark):
    options = {
        "templates": [("House", "for use within the house alone")],
        "cues": "house",
    }
    (row,) = run_license_scan(spark, ["For use within the house alone!"], **options)
    assert row["licenses"] == ["House"]
