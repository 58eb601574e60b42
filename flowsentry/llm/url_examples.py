"""Labelled example URLs from which the URL filter learns. All addresses are made up."""

from __future__ import annotations

from itertools import product

# Gambling, pills, adult pages, trackers, spam and link farms, fraud, piracy and loan offers.
UNWANTED_HOSTS = """
casino-royal best-casino online-casino casinowin24 win-poker poker-free slots-jackpot mega-jackpot sports-bets
bets-today free-betting bet-and-win lucky-roulette gambling-tips
cheap-viagra pills-online discount-pills no-prescription cialis-shop diet-pills cheap-meds weight-loss-miracle
adult-videos free-porn xxx-movies adult-chat hot-sex-cams adult-dating nude-pics escort-girls x-rated porn-x
track-clicks ad-server ads-network popup-ads click-tracker adtracking ads-banner affiliate-ads
spam-links link-farm seo-spam content-farm buy-backlinks spamblog link-spam cheap-followers
iphone-winner you-won-prize secure-login-verify account-suspended
free-crack-download warez-cracks torrent-movies-free keygen-serial
payday-loans-fast quick-cash-loans bitcoin-doubler crypto-profit get-rich-quick replica-watches fake-rolex
""".split()

# Companies, schools, papers, projects, towns and people, in several languages.
ORDINARY_HOSTS = """
news daily-paper weather encyclopedia library university physics museum city-council hospital school recipes garden-notes
bahn zeitung stadt buecherei reisen wetter journal mairie cuisine histoire musee voyage
noticias escuela cocina historia biblioteca viajes theatre train-times health-service bank astronomy maps
parliament law-review open-source code books furniture bicycle-repair music-school choir farm-museum tractor
statistics chess-club lantern river harbour winter window swing meadow bridge island
better-english alphabet address roads adults-learning pharmacy-school trackandfield cashmere
airport ferry museum-cafe brewery bakery cathedral orchard sailing hiking camping
""".split()

# Both kinds of hosts have the same kinds of names and paths around them.
BEFORE = ("", "www.", "blog.", "m.")
AFTER = (".example.com/", ".example.net/en/4127", ".example.org/de/88.html", ".example.com/fr/5120/", ".example.net/es/639", ".example.org/about")

# Paths that tell, on hosts that don't.
UNWANTED_PATHS = "casino/bonus cheap-pills/order adult/videos porn/free ads/click spam/links poker/table crack/keygen".split()
ORDINARY_PATHS = "news/2021/04 wiki/Tree research/papers recipes/soup en/lessons/7 images/photo.jpg docs/manual contact".split()


def example_urls() -> list[tuple[str, int]]:
    """URLs and whether they are unwanted (1) or not (0)."""
    rows = []
    for hosts, paths, label in ((UNWANTED_HOSTS, UNWANTED_PATHS, 1), (ORDINARY_HOSTS, ORDINARY_PATHS, 0)):
        for i, host in enumerate(hosts):
            rows += [(f"http://{BEFORE[(i + j) % 4]}{host}{AFTER[(i + 2 * j + j // 3) % 6]}", label) for j in range(3)]
        rows += [(f"http://{host}.example.org/{path}", label) for host, path in product(("files", "www.pages"), paths)]
    return rows
