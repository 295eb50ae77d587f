"""A small seed dataset of labelled pages in common layouts. All text is synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.html_tokens import CONTENT_END, CONTENT_START
from shelfcast.sources.scratch import create_literal_table

_PROSE = (
    "The ferry left the harbour an hour late, and by the time it had rounded the northern cape "
    "most of the passengers had gone below to wait for the rain to pass over the islands."
)
_LINKS = "<ul>" + "<li><a href='/section'>More news</a></li>" * 5 + "</ul>"
_STORY = (
    f"<h1>A slow crossing</h1><p>{_PROSE} {_PROSE}</p><p>{_PROSE} See the <a href='/map'>map</a>."
    f"</p><div class='advert'><a href='/offer'>Book now</a></div><h2>On board</h2><p>{_PROSE} "
    f"<em>Nobody</em> minded.<br>{_PROSE}</p><ul><li>Tea was served.</li><li>So was soup.</li></ul>"
    f"<aside>{_LINKS}</aside><blockquote>{_PROSE}</blockquote><p>{_PROSE} {_PROSE}</p>"
)
_LAYOUTS = (
    "<header><h1>The Coast</h1></header><nav>{links}</nav><main><article>{story}</article>"
    "<section><h3>Two replies</h3><p>I was on that boat <b>too</b>.<br>Never again.</p></section>"
    "</main><footer><p>All rights reserved.</p></footer>",
    "<div><span>This site stores settings.</span> <a href='/ok'>Accept</a></div>{links}"
    "<main>{story}</main><aside><h3>Most read</h3>{links}</aside><p>Contact us</p>",
    "<div id='menu'>{links}</div><div><div>{story}</div></div>"
    "<div class='comments'><p>Lovely <i>piece</i>.<br>Thanks.</p></div>"
    "<div id='footer'>Imprint</div>",
    "<div><div><img src='logo'><span>The Coast</span></div>{links}</div><div>{story}</div>"
    "<div><div><b>Read next</b><br>{links}</div></div>"
    "<div><small>All rights reserved.</small></div>",
    "<table><tr><td>{links}</td><td>{story}</td></tr>"
    "<tr><td><a href='/'>Home</a></td></tr></table>",
)


def example_pages(spark: SparkSession) -> DataFrame:
    """Return example pages (`html`) with content delimited by `CONTENT_START` and `CONTENT_END`."""
    labelled_content = CONTENT_START + _STORY + CONTENT_END
    bodies = [
        layout.format(story=labelled_content, links=_LINKS) for layout in _LAYOUTS
    ]
    pages = [(f"<html><body>{body}</body></html>",) for body in bodies]
    return create_literal_table(spark, pages, "html string")
