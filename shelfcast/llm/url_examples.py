"""A small seed dataset of labelled URLs. All sites are fictional and use reserved domains."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Site names typical of gambling, pharmacy spam, adult content, ad servers, scams and piracy.
BLOCKED_SITES = """
    lucky-casino casino-bonus onlinecasino24 jackpot-slots poker-win win-big-now sports-bets
    bets-online best-betting free-spins roulette-cash diet-pills pills-discount buy-viagra
    cheap-meds no-prescription-pharmacy cheap-replica adult-cams adult-dating xxx-videos
    hot-porn-tube sexy-escorts ads-server popup-ads banner-ads-net click-track track-pixel
    adclick-tracker link-farm content-farm spam-mailer bulk-spam seo-backlinks free-money
    get-rich-fast payday-loans crypto-doubler free-prize-winner warez-crack keygen-torrent
""".split()

# Site names typical of reference works, news, schools, public bodies, shops and personal pages.
ALLOWED_SITES = """
    encyclopedia dictionary open-textbooks city-library university physics-institute maths-club
    history-museum national-archive daily-herald the-morning-post weather-service town-council
    health-ministry statistics-office python-docs developer-guide open-source-forum questions
    garden-journal kitchen-recipes travel-diary birdwatchers chess-society orchestra theatre
    northern-railway mountain-rescue children-hospital science-weekly astronomy earth-and-ocean
    philosophy-reader literature-review engineering-notes architecture photography woodworking
    zeitung hochschule stadtwerke bibliotheque lejournal universidad noticias ayuntamiento
    annasmith johnson-family oakfield brightwater greenhill riverside atlas meridian foundation
    teachers-network translation furniture-store bookshop bakery chemistry-lessons geography
    parish-records rowing-club language-school allotments consumer-advice law-reports film-critic
    poetry-quarterly railway-modelling nursing-handbook wildlife-trust harbour-authority knitting
    economics-seminar software-manual hiking-routes folk-music climate-observatory
""".split()

# Every site uses all templates so that subdomains, domains and generic paths do not leak the label.
_URL_TEMPLATES = (
    "https://www.{}.example.com/",
    "http://{}.example.net/en/2019/index.html",
    "https://m.{}.example.org/de/about",
    "https://blog.{}.example.com/fr/page/348",
)
_BLOCKED_PATHS = (
    "/casino/bonus /buy-cheap-pills /xxx/videos /ads/click /betting-odds".split()
)
_ALLOWED_PATHS = (
    "/wiki/Main_Page /articles/today /docs/tutorial /research/papers /recipes".split()
)


def example_urls(spark: SparkSession) -> DataFrame:
    """Return about 600 labelled examples with the columns `url` and `blocked`."""
    lines = []
    for blocked, sites, paths in (
        (True, BLOCKED_SITES, _BLOCKED_PATHS),
        (False, ALLOWED_SITES, _ALLOWED_PATHS),
    ):
        for site, path in zip(sites, cycle(paths)):
            templates = (*_URL_TEMPLATES, "https://{}.example.org" + path)
            lines += [f"{template.format(site)},{blocked}" for template in templates]
    line = F.explode(F.split(F.lit(" ".join(lines)), " ")).alias("line")
    row = F.from_csv("line", "url string, blocked boolean").alias("row")
    return spark.range(1, numPartitions=1).select(line).select(row).select("row.*")
