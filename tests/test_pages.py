import datetime

from civicpanel.sources.pages import element_text, extract_records

FIELDS = [("lblSchName", "name"), ("hlUrl", "web_url")]


def page(*rows):
    """A made-up listing page."""
    cells = "".join(f'<tr><td><span class="x" id="GridView1_lblSchName_{i}">{name}</span></td>'
                    f'<td><a id="GridView1_hlUrl_{i}" href="#">{url}</a></td></tr>' for i, (name, url) in enumerate(rows))
    return f"<script>{'x < 1;' * 1000}</script><table>{cells}</table><span>footer</span>"


def test_text_of_nested_elements():
    assert element_text("<span id=a><b>Sun</b> &amp; <span>Moon</span><br>Star</span> after") == "Sun & MoonStar"
    assert element_text("<span id=a></span><b>after</b>") == ""
    assert element_text("<span id=a>1 &lt; 2&#33; <i>open") == "1 < 2! open"


def test_records_come_from_the_latest_page(spark):
    day = datetime.datetime(2020, 1, 1)
    rows = [(1, "u", day, page(("old", ""))),
            (2, "u", day + datetime.timedelta(1), page(("<b>Sun</b> &amp; <span>Moon</span> school", "a?b=1&amp;c=2"), ("two", ""))),
            (3, "v", day, page(("x", "y")).replace("hlUrl_0", "other")), (4, "w", day, "<p>no table</p>"), (5, "z", day, None)]
    records, bad = extract_records(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string"), FIELDS)
    assert [tuple(r) for r in records.orderBy("row_idx").collect()] == [
        (2, 0, "Sun & Moon school", "a?b=1&c=2"), (2, 1, "two", "")]
    assert [tuple(r) for r in bad.collect()] == [(3, "unequal field counts", "1,0")]
