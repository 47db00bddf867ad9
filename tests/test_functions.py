"""Test column functions on hand-picked cases, and against Python's standard parsers on generated inputs."""

import os.path
import random
from datetime import date
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from gridledger.functions import dates, html, names, text, urls
from tests.support import create_dataframe


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input string to its expected result, and null to ``on_null``."""

    def check_cases(column_func, cases, on_null=None):
        cases = {**cases, None: on_null}
        input_df = create_dataframe(
            spark, "value string", [(value,) for value in cases]
        ).repartition(1)
        assert dict(input_df.select("value", column_func("value")).collect()) == cases

    return check_cases


def test_number_parses_only_finite_decimals(check):
    valid_cases = {
        "12": 12.0,
        "-0.5": -0.5,
        "+3.": 3.0,
        ".25": 0.25,
        "1e3": 1000.0,
        "\xa0 7\t\n": 7.0,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        "",
        "-",
        ".",
        "1,250",
        "40 MW",
        "2*60",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1F",
        "1 2",
        "১২",
    ]
    check(text.number, valid_cases | dict.fromkeys(invalid_inputs))


def test_stripped_removes_only_unicode_whitespace(check):
    ideographic_space = "\N{IDEOGRAPHIC SPACE}"
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    check(
        text.stripped,
        {
            f"\t{ideographic_space}a  b\xa0\r\n": "a  b",
            " ": "",
            f"{zero_width_space}a": f"{zero_width_space}a",
        },
    )


def test_fuel_name_lowercases_ascii_only(check):
    cases = {
        " GAS ": "gas",
        "Gas/Diesel": "gas/diesel",
        "ÖL": "Öl",
        "0": "unknown",
        " ": "unknown",
        "00": "00",
    }
    check(text.fuel_name, cases, on_null="unknown")


def test_detects_totals_and_cleans_area_labels(check):
    check(
        text.is_total,
        {"Grand TOTAL": True, "Teetotal Works": True, "tota": False, "to tal": False},
    )
    labels = {
        "North Area Total": "North",
        "AREA TOTAL\tEast area total ": "East",
        "area total": "",
    }
    check(lambda value: text.clean_area_label(value, "area total"), labels)


def test_date_from_name_parses_only_leftmost_match(check):
    valid_cases = {
        "x_2020.03.01.pdf": date(2020, 3, 1),
        "12020_03-031": date(2020, 3, 3),
        "0001-01-01": date(1, 1, 1),
    }
    check(
        dates.date_from_name,
        valid_cases
        | dict.fromkeys(["2020-02-30 2020-02-27", "0000-01-01", "2020-3-01", "notes"]),
    )


def test_date_from_prefix_requires_leading_iso_date(check):
    cases = {
        "2019-01-01x.xls": date(2019, 1, 1),
        "2019.01.01": None,
        " 2019-01-01": None,
        "2019-13-01.xls": None,
    }
    check(dates.date_from_prefix, cases)


def test_day_first_date_parsing_in_lenient_and_strict_modes(check):
    common_cases = {
        "Daily Report 05-03-2021.xlsm": date(2021, 3, 5),
        "Daily Report 05.3.21.xlsm": date(2021, 3, 5),
        "daily_report_0603-2021.xls": date(2021, 3, 6),
        "DailyReport-07-032021.xlsm": date(2021, 3, 7),
        "x 01-01-69": date(1969, 1, 1),
        "x 01-01-68": date(2068, 1, 1),
        "x 29-02-00": date(2000, 2, 29),
        "Daily Report 5-03-2021.xlsm": None,
    }
    misparsed_cases = {
        "x 29-02-2021": date(2020, 2, 29),
        "x 2021-03-15": date(2015, 3, 21),
        "x 01-01-0000": date(2000, 1, 1),
    }
    check(dates.date_from_messy_name, common_cases | misparsed_cases)
    check(
        lambda name: dates.date_from_messy_name(name, strict=True),
        common_cases | dict.fromkeys(misparsed_cases),
    )


def test_cell_dates_prefer_month_first(check):
    march_5_inputs = [
        "2021-03-05",
        " 2021-03-05 23:59:59\xa0",
        "3/5/2021",
        "03-05-2021",
        "3.5.2021",
        "5-mAR-2021",
    ]
    invalid_inputs = [
        "soon",
        "44260",
        "31/02/2021",
        "3/5-2021",
        "3/5/21",
        "31-Feb-2021",
        "5-Mrz-2021",
        "1/1/0000",
        "2021-3-5",
    ]
    other_cases = {
        "25/03/2021": date(2021, 3, 25),
        "4-Nov-2018": date(2018, 11, 4),
        "10-Oct-1582": date(1582, 10, 10),
    }
    check(
        dates.cell_date,
        dict.fromkeys(march_5_inputs, date(2021, 3, 5))
        | dict.fromkeys(invalid_inputs)
        | other_cases,
    )


def test_month_from_name_parses_named_and_numeric_months(check):
    march_inputs = [
        "Summary Mar 2021.pdf",
        "MARCH_2021",
        "summary_2021-03.xlsx",
        "2021.03.31 totals",
    ]
    check(
        dates.month_from_name,
        dict.fromkeys(march_inputs, date(2021, 3, 1))
        | {"Summary 2021": None, "2021-13": None},
    )


def test_extension_and_stem_match_splitext(check):
    random_choices = random.Random(1).choices
    cases = {
        "".join(random_choices("a. \né", k=length))
        for length in range(7)
        for _ in range(60)
    }
    check(names.stem, {name: os.path.splitext(name)[0] for name in cases})
    check(names.extension, {name: os.path.splitext(name)[1] for name in cases})


def test_file_name_predicates_and_normalization(check):
    check(
        names.is_canonical_name,
        {"2021-13-45.x": True, "2021-03-04.xls\n": False, "2021-03-04.é": False},
    )
    check(
        names.is_copy_name,
        {"a (12).xls": True, "a(1)": True, "a (1).b.xls": False, "a ().xls": False},
    )
    check(names.original_name, {"a (1)  (2).xls": "a (1).xls", "a\t(1)": "a\t"})
    check(
        names.has_extension,
        {
            "a.xls": True,
            "a.xlsm": True,
            "a.xlsx": False,
            "a.XLSM": False,
            "axls": False,
        },
    )
    check(
        names.normalize_report_name,
        {"DAILY _ report - 1, daily\xa0report": "Daily_Report_1, Daily_Report_"},
    )


def test_url_resolution_matches_rfc_3986_examples(check):
    paths = {
        "g": "/b/c/g",
        "./g": "/b/c/g",
        "g/": "/b/c/g/",
        "/g": "/g",
        "?y": "/b/c/d;p?y",
        "g?y": "/b/c/g?y",
        "#s": "/b/c/d;p?q#s",
        ";x": "/b/c/;x",
        "": "/b/c/d;p?q",
        ".": "/b/c/",
        "..": "/b/",
        "../g": "/b/g",
        "../..": "/",
        "../../../g": "/g",
        "/./g": "/g",
        "/../g": "/g",
        "g.": "/b/c/g.",
        "..g": "/b/c/..g",
        "./g/.": "/b/c/g/",
        "g/../h": "/b/c/h",
        "g?y/../x": "/b/c/g?y/../x",
        "g#s/./x": "/b/c/g#s/./x",
        "g//h/../i": "/b/c/g//i",
        "a b%20é": "/b/c/a b%20é",
    }
    cases = {href: f"http://a{path}" for href, path in paths.items()} | {
        "g:h": "g:h",
        "//g": "http://g",
    }
    check(
        lambda href: urls.resolve_urls(F.lit("http://a/b/c/d;p?q#f"), F.array(href))[0],
        cases,
    )
    check(
        lambda href: urls.resolve_urls(F.lit("http://a?x=/y"), F.array(href))[0],
        {"g": "http://a/g"},
    )


def test_extracts_file_name_from_url(check):
    cases = {
        "http://a/d/x%20y.xls;v=1?p=/q#r/s": "x%20y.xls",
        "http://a/d;v/x y": "x y",
    }
    check(urls.url_file_name, cases | {"http://a/d/": "", "http://a": ""})


def test_decodes_entities_in_attribute_values(check):
    cases = {
        "a&amp;b&amp;amp;": "a&b&amp;",
        "&#47;&#x2F;&sol;&eacute;&#128512;&#38;lt;": "///é\N{GRINNING FACE}&lt;",
        "?a&copy=2&nosuch;&amp b&": "?a&copy=2&nosuch;& b&",
        "&#0;&#xD800;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 3,
    }
    check(lambda value: html.decode_entities(F.col(value)), cases)


def hrefs(page):
    return F.array_compact(
        F.transform(
            html.extract_anchor_tags(page),
            lambda tag: html.extract_attribute(tag, "href"),
        )
    )


def test_href_extraction_matches_html_parser(check):
    # Synthetic HTML fragments, including link-like markup that must not be extracted.
    fragments = [
        '<a href="/a">x</a>',
        "<A class=b HREF = '/b c'>",
        "<a\nhref=/c?d=e>",
        '<a title="1 > 0" href="/d">',
        '<a data-href="/no">',
        "<a title=' href=\"/no\" ' href='/e' href='/no'>",
        '<a download href="/f"/>',
        '<!-- <a href="/no"> -->',
        "<SCRIPT>x = '<!-- <a href=\"/no\">'</SCRIPT>",
        '<area href="/no">',
        '<a href="">',
        "<p title='<a href=\"/no\">'>",
        '<a name="top">',
        "1 < 2, it's so",
        '<a class="x"href="/g">',
        "<a href=/it's>",
    ]

    def parse_hrefs(page: str) -> list[str]:
        links = []
        parser = HTMLParser()
        parser.handle_starttag = lambda tag, attrs: links.extend(
            [v for k, v in attrs if (tag, k) == ("a", "href")][:1]
        )
        parser.feed(page)
        return links

    random_choices = random.Random(2).choices
    check(
        hrefs,
        {
            page: parse_hrefs(page)
            for page in ("".join(random_choices(fragments, k=8)) for _ in range(200))
        },
        on_null=[],
    )


def test_href_extraction_handles_very_long_pages(check):
    filler = f"<!--{'-x' * 200_000}--><script>{'<' * 200_000}</script>{'<b ' * 200_000}><p {'k=v ' * 50_000}>"
    check(
        hrefs,
        {f"{filler}<a {'k=v ' * 50_000}href=/last><!-- <a href=/no>": ["/last"]},
        on_null=[],
    )
    check(hrefs, {f"<a href=/first>{'<a ' * 200_000}": ["/first"]}, on_null=[])
