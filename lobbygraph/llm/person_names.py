"""Per-script reference data for detecting and replacing person names."""

from typing import NamedTuple


class ScriptNames(NamedTuple):
    """Name data for one Unicode script. Word lists are space-separated, and pairs are (female, male)."""

    unicode_name: str
    given_names: tuple[str, str]
    syllables: str
    given_endings: tuple[str, str]
    family_endings: tuple[str, str]
    female_family_name: str


# Common given names that are not also ordinary words, plus syllables and suffixes for generating synthetic names.
SCRIPTS = (
    ScriptNames(
        "Cyrillic",
        (
            "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        ),
        "бел вол гор дан жар зим кар лад мир нов пол рад сав тих фед яр",
        ("ина", "ослав"),
        ("ова", "ов"),
        "(?:ва|на|ая)$",
    ),
    ScriptNames(
        "Greek",
        (
            "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
        ),
        "βασ γαλ δημ θαν καλ λαμ μαρ νικ παπ σταμ φιλ χαρ",
        ("ία", "ιος"),
        ("ίδου", "ίδης"),
        "[^ς]$",
    ),
    ScriptNames(
        "Latin",
        (
            "Aisha Alice Amanda Amy Angela Anna Anne Ashley Barbara Betty Brigitte Carmen Carol Catherine Christine "
            "Claire Claudia Cynthia Deborah Donna Dorothy Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen "
            "Isabel Jane Jennifer Jessica Julia Karen Kathleen Kimberly Laura Linda Lisa Lucía Margaret Maria María "
            "Marie Mary Melissa Michelle Monika Nancy Nathalie Nicole Olga Olivia Patricia Priya Rachel Rebecca "
            "Sandra Sarah Sharon Sophie Stephanie Susan Ursula",
            "Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Donald "
            "Edward Eric François Gary George Giuseppe Hans Henry Hiroshi Ivan Jacob Jacques James Jason Javier "
            "Jeffrey John Jonathan José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Luis Matthew Michael Miguel "
            "Mohammed Nicholas Omar Patrick Paul Pedro Peter Philippe Pierre Rahul Richard Robert Ronald Ryan "
            "Samuel Stephen Steven Thomas Timothy William Wolfgang",
        ),
        "bal bren cal cor dal fen gar hol kel lor mar nel pel ros sil tor val wen",
        ("ina", "io"),
        ("ley", "ley"),
        "^$",
    ),
)
FEMALE_NAMES, MALE_NAMES = (
    " ".join(names).split()
    for names in zip(*(script.given_names for script in SCRIPTS))
)

# Names that are also ordinary words, so capitalization alone does not indicate a person.
COMMON_WORDS = (
    "april august autumn best bill black brown chase cook cross dawn day early faith frank good grace grant gray "
    "green grey hill hope hunt joy june king little long love march mark may page park price rich rose short small "
    "stone strong sue summer west white will winter wood young"
).split()
# Stop words that are never names, even in all-caps text or after an abbreviation that ends a sentence.
FUNCTION_WORDS = "and are at but by for from had has in is it of on or said the they this to was we were with".split()
# Regex for the particles that precede a family name.
PARTICLES = (
    "van de[nr]|van|von der|von|de la|de los|della|del|de|di|da|dos|du|bin|ibn|ter"
)

# Regexes for the honorifics that precede a name.
FEMALE_TITLES = r"Mrs\.?|Ms\.|Miss|Frau|Mme\.?|Madame|Sra\.|Señora"
MALE_TITLES = r"Mr\.?|Herr|Monsieur|Sr\.|Señor"
OTHER_TITLES = r"Mx\.?|Dr\.|Prof\."
