"""A small hand-labelled seed dataset of URLs, for use until a crawl has its own labels.

All URLs are synthetic and use the reserved ``example`` domain. Some blocked URLs are identifiable by their host and
others only by their path. Many allowed URLs are hard negatives that share a substring with a blocked one.
"""

from pyspark.sql import DataFrame, SparkSession

from ringwatch.execution import create_literal_df

# Each entry is a host and a path. Covers gambling, pill sellers, adult sites, ads and tracking, spam, piracy and scams.
BLOCKED_URLS = """
    royalcasino/ casino-palace/en/lobby m.grand-casino/slots livecasino24/fr/roulette top-bets/football/odds
    m.sportbets/live bets-and-odds/de/bonus www.pokerstakes/tables poker-bonus/signup jackpot-slots/play
    lucky-jackpot/win megaslots/free-spins games-hub/casino/roulette city-blog/poker-bonus-codes tips4u/bets/jackpot
    discount-pills/order pills-direct/en/cart bluepills24/buy www.viagra-online/ rx-noprescription/pills
    generic-viagra/fr/order meds-noprescription/cheap health-notes/buy-viagra-cheap forum-talk/cheap-diet-pills
    adultcams/live hot-adult/videos adult-dating/de/join m.adult-tube/ xxx-tube/new xxxclips/hd freeporn/clips
    porn-videos/en/top escort-girls/book media-share/xxx/videos img-host/adult/porn night-guide/escort/girls
    ads-server/banner.js adserver/click popup-ads/serve cdn.ads-network/pixel.gif www.bannerads/en/serve
    click-tracker/redirect track-pixel/collect user-tracking/beacon m.adtrack/click static-files/ads/banner/728x90
    metrics-cdn/tracker/pixel.gif affiliate-click/redirect spam-blast/send spamlinks/list bulk-spam/de/mailer
    link-farm/backlinks contentfarm/spun/4417 seo-backlinks/buy www.clickfarm/followers guestbook-world/spam/backlinks
    warez-zone/crack keygen-crack/download free-warez/keygen soft-archive/crack/keygen-2020 pirate-torrents/movies
    win-a-prize/claim prize-winner/claim-now get-rich-fast/en/offer promo-mail/claim-your-prize
    www.vegas-casino/en/2210 blog.casinobonus/de/815.html mobile-casino/fr/7302/ casino777/poker/cash newcasinos/top
    www.easy-bets/en/3348 blog.hotbets/fr/620/ m.daily-bets/de/9051.html bets247/tennis/odds bigwin-slots/jackpot
    m.slots-fever/en/1187 www.poker-kings/fr/5526 cashpoker/de/478/ jackpot-city/bonus sport-tips/bets/odds/slots
    www.love-pills/en/6419 m.slim-pills/fr/2073.html blog.pills-outlet/de/884/ power-pills/viagra buyviagra/en/31
    www.adult-zone/en/7765 blog.adultfilms/fr/3902/ m.best-adult/de/146.html xxx-adult/cams www.xxx-cams/en/5280
    m.pornzone/fr/8643 hardporn/xxx/12 blog.porn-pics/de/2957 vip-escort/en/704 escort-list/adult/girls
    www.ads-click/en/4136 m.smart-ads/fr/9820/ blog.ads-media/de/365.html banner-ads/popup ads-tracker/pixel
    www.pixel-track/en/1598 geo-track/beacon/click m.webtracker/fr/6047 video-cdn/ads/popup/serve
    www.spam-hub/en/2834 m.spam-king/fr/7119.html blog.autospam/de/593/ comment-spam/mailer cheap-backlinks/spam
    www.crack-warez/en/8206 m.allkeygen/fr/1372 piratebox/torrents/crack warez-torrents/de/95 instant-prize/claim
""".split()
ALLOWED_URLS = """
    www.dailyherald/ dailyherald/en/2021/05/council-budget news.rivertimes/world/8841 m.morningpost/fr/1290.html
    wiki.openknowledge/en/Alphabet www.citylibrary/catalog/search docs.buildtool/en/install.html dev.codeforge/issues/77
    blog.slowcooking/de/3381/ recipes-daily/soups/lentil www.gardenhelp/fr/roses m.trainplanner/de/5120
    www.northuniversity/admissions physics.northuniversity/papers/2019 schoolportal/en/timetable maths-tutor/algebra/12
    www.townhall/services/permits weather-now/forecast/week m.museumofart/en/6604 history-notes/rome/roads
    crossroads-cafe/menu downloads.linuxmirror/iso/ threads-and-needles/shop/yarn www.beads-craft/en/207
    racetrack-results/2020/ soundtrack-reviews/film/9132 caterpillars-guide/species pillow-shop/de/beds
    oilspills-report/data alphabets-world/greek diabetes-support/en/diet better-homes/fr/4750.html winter-sports/ski/
    windows-help/drivers darwin-society/essays farmers-market/stalls www.pharmacy-college/courses
    evening-classes/en/pottery spanish-lessons/verbs/2 space-agency/missions/mars casserole-club/recipes
    cassini-archive/images/355 freelance-guide/taxes freesoftware/licenses cheapflights-compare/routes
    hotel-lakeview/rooms livemusic-hall/events royal-ballet/tickets games-hub/chess/openings city-blog/parks/new-trees
    tips4u/cleaning/ovens health-notes/sleep/7 forum-talk/bicycles/gears media-share/photos/birds img-host/albums/2048
    night-guide/stars/orion static-files/fonts/serif.woff metrics-cdn/status guestbook-world/entries/31
    soft-archive/editors/manual promo-mail/unsubscribe www.bookshop/fr/8025/ blog.travelnotes/en/963 m.jobboard/de/7718
    support.phonemaker/faq bank-of-town/contact www.footballclub/team/ video.lectures/biology/5 shop.toolshed/cart
    maps.cityguide/en/ openstats/population.csv www.charityrun/signup m.localradio/live blog.ferro/fr/1456
    www.kandula/de/6238.html m.ostrava/en/5871 lindqvist/fr/2794/ www.tamarind/en/9407 blog.okonomi/de/3062
    www.birdwatch/en/4471 m.chesscorner/fr/3158.html blog.knitting-circle/de/726/ www.violin-school/en/8890
    m.hiking-trails/fr/2415 blog.tea-house/de/6583.html www.poetry-pages/en/139/ m.science-weekly/fr/7042
    blog.woodwork/de/5316 www.family-clinic/en/9268.html m.student-union/fr/847/ blog.film-diary/de/1725
    www.sailing-club/en/3609 m.astronomy-hub/fr/4982.html blog.bakers-zone/de/258/ www.best-novels/en/6137
    easy-recipes/bread smart-homes/lights/8 mobile-repair/screens powergrid-news/outages love-poems/sonnets
    hardware-store/nails portal.engineering/bridges sportsclub/tennis/results newcomers-guide/housing
""".split()


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return the seed URLs as a ``(url, label)`` DataFrame, where label 1 means block."""
    labelled = [
        (entry, label)
        for label, entries in enumerate((ALLOWED_URLS, BLOCKED_URLS))
        for entry in entries
    ]
    rows = [
        ("https://" + entry.replace("/", ".example/", 1), label)
        for entry, label in labelled
    ]
    return create_literal_df(spark, rows, "url string, label int")
