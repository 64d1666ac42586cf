"""A small table of labelled addresses that teach the URL classifier which hosts and paths to block.

All are made up, in the way such sites name themselves, and lie in domains reserved for examples.
"""

from __future__ import annotations

#: Gambling, adult content, dubious medicine and credit, piracy, deceit and pure advertising.
BLOCKED = """
royal-casino.example/bonus/no-deposit
www.casinolounge.example/en/slots
onlinecasino24.example/jackpot
luckyslots.example/free-spins
slot-machines.example/play
casino-palace.example/es/bono
livecasino.example/de/spiele
www.megacasino.example/fr/bonus
casino.vipgames.example/en/roulette
casino-spins.example/1
pokerroom.example/tournaments/join
online-poker.example/es/jugar
m.pokerchips.example/en/
www.mobile-casino.example/es/
texas-poker-cash.example/
www.betmaster.example/football/odds
sportsbetting.example/live-bets
free-bets-daily.example/
roulette-wheel.example/win-real-money
bingo-jackpots.example/signup
lotterywinner.example/claim-prize
gambling-tips.example/blackjack
xxx-videos.example/watch/8812
www.hotporn.example/categories
pornmovies.example/free
sexchat.example/live/rooms
adult-dating.example/meet-singles-tonight
adult-videos.example/es/gratis
hot-singles.example/es/1
www.adultmovies.example/fr/1
porn-tube.example/de/neu
adultcams.example/models
nude-pictures.example/gallery/12
escort-service.example/city
hotgirls.example/webcam
buy-viagra.example/no-prescription
cheapcialis.example/order
www.discount-pills.example/shop/pills
pillstore.example/cheap-meds
diet-pills.example/es/comprar
sleeping-pills.example/en/7-days
steroids-shop.example/buy-online
weightloss-miracle.example/lose-20-pounds
slimming-pills.example/offer
painkillers-online.example/without-prescription
payday-loans-now.example/apply
instantloan.example/bad-credit-ok
quick-cash.example/get-money-today
get-rich-fast.example/secret
make-money-home.example/earn-5000-a-week
loans-today.example/no-credit-check
crypto-doubler.example/send-btc
bitcoin-profit.example/guaranteed
forex-signals.example/vip
binaryoptions.example/trade-now
free-iphone-winner.example/claim
giveaway-prizes.example/congratulations
you-won.example/survey/reward
account-verify.example/login/secure-update
secure-login-update.example/verify/password
paymentconfirm.example/signin/verify-account
free-download-crack.example/keygen
cracked-software.example/serial-keys
warez-world.example/full-version-crack
torrents-hd.example/movies/download
free-movies-stream.example/watch-online-free
replica-watches.example/cheap-luxury
fake-documents.example/buy-passport
designer-replica.example/bags/sale
ads.mediatrack.example/banner/click
adserver.example/pop?id=3
www.clicktracker.example/redirect
popunder-ads.example/serve
trafficexchange.example/autosurf
seo-backlinks.example/buy-links
buy-followers.example/cheap-likes
linkfarm.example/directory/submit
spam-mailer.example/bulk-email
emailblast.example/buy-list
malware-scan.example/your-pc-is-infected
pc-cleaner-free.example/download-now
virus-alert.example/call-support
hacktool.example/trojan/builder
psychic-hotline.example/love-spells
miracle-cure.example/doctors-hate-this
news-site.example/sponsored/casino-bonus
forum.townpage.example/user/cheap-viagra-online
blog.oldpages.example/tag/free-porn
downloads.hobby.example/crack/keygen.exe
""".split()

#: Ordinary sites in several languages, some with words that look a little like blocked ones.
ALLOWED = """
www.city-library.example/opening-hours
museum-of-nature.example/exhibitions/dinosaurs
riverside-school.example/timetable
university.example/departments/physics
www.townhall.example/services/parking
weather-station.example/forecast/tomorrow
dailynews.example/politics/2021/04/budget
www.morning-herald.example/local/bridge-opens
science-journal.example/articles/10234
gardening.example/tips/tomatoes
homecooking.example/recipes/bread
bakery-miller.example/products
coffeehouse.example/menu
bookshop.example/new-releases
www.poetry-corner.example/authors
history-society.example/archive/1890
mountain-club.example/routes/easy
sailing.example/lessons
football-league.example/results/saturday
chess-club.example/openings
tennis-courts.example/booking
cycle-repair.example/workshop
railway-times.example/stations
airport-info.example/arrivals
hotel-seaview.example/rooms
travelguide.example/asia/temples
health-centre.example/vaccination
dentist-brown.example/contact
hospital.example/wards/children
pharmacy-museum.example/history
nursing-college.example/courses
software-docs.example/manual/install
developer.example/reference/strings
opensource-project.example/download/source
www.astronomy.example/planets/saturn
chemistry-lab.example/experiments
mathematics.example/theorems/proof
geology.example/rocks
birdwatching.example/species/heron
animal-shelter.example/adopt
farmers-market.example/vegetables
village-church.example/events
charity-run.example/register
volunteers.example/how-to-help
parliament.example/debates
courts.example/judgments
tax-office.example/forms
credit-union.example/savings
insurance-advice.example/questions
law-firm.example/team
architects.example/projects/library
carpenter.example/furniture
paint-and-paper.example/colours
music-school.example/piano
orchestra.example/concerts
theatre-royal.example/tickets
filmfestival.example/programme
photo-album.example/landscapes
knitting-patterns.example/socks
toys-and-games.example/puzzles
essex-history.example/parish-records
adult-education.example/evening-classes
winning-essays.example/students
address-book.example/help
badminton.example/rules
spices.example/pepper
www.stadtbibliothek.example/oeffnungszeiten
grundschule.example/eltern
wetterdienst.example/vorhersage
gartenbau.example/ratgeber/rosen
tageszeitung.example/wirtschaft
wanderverein.example/termine
www.mairie.example/demarches
cuisine-facile.example/recettes/soupe
journal-du-soir.example/culture
lycee.example/inscriptions
voyages.example/destinations/montagne
jardin-botanique.example/visites
www.ayuntamiento.example/tramites
biblioteca.example/catalogo
noticias-hoy.example/deportes
cocina-casera.example/recetas/arroz
colegio.example/calendario
museo.example/horarios
wiki.example/index.html
blog.martha.example/2019/07/summer-walk
forum.woodwork.example/thread/331
shop.pottery.example/bowls
karlo.example/about
venira.example/
cathedral.example/en/7-days
www.dolmera.example/es/
rowing-club.example/1
m.farmhouse.example/fr/1
observatory.example/de/neu
kitchen-garden.example/es/gratis
www.fire-brigade.example/en/
lakeside-inn.example/fr/
pintora.example/de/
harbour-master.example/es/1
tomasel.example/en/index
ornith.example/page/2
belagro.example/contact
www.sundari.example/team
lunetto.example/news
harvik.example/products/17
""".split()


#: Each address stands in all of these domains, so that they tell nothing about the verdict.
DOMAINS = (".example/", ".example.com/", ".example.net/", ".example.org/")


def labelled_urls() -> list[tuple[str, str]]:
    """``(url, verdict)`` pairs."""
    labelled = [(address, verdict) for verdict, table in (("block", BLOCKED), ("allow", ALLOWED)) for address in table]
    return [(f"https://{address.replace(DOMAINS[0], domain)}", verdict) for address, verdict in labelled for domain in DOMAINS]
