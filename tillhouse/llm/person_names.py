"""Reference data for detecting person names and generating pseudonyms."""

# Honorifics in English, German, French and Spanish, which indicate that a name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta".split()

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Chloé Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane"
        " Jennifer Julia Katrin Laura Linda Lucía Maria María Marie Mary Monika Olivia Priya Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José"
        " Joseph Juan Jürgen Klaus Luis Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}

# Synthetic surnames are built from a stem, one or more middle syllables and an ending.
SURNAME_STEMS = {
    "Latin": "Al Bar Cal Dor El Fen Gar Hal Jor Kel Lan Mor Nor Pel Ros Sal Tor Var Wen".split(),
    "Cyrillic": "Бел Вол Гор Дуб Жур Зим Кол Лес Мир Нов Рыб Сок Тих".split(),
    "Greek": "Αλ Βαρ Γαλ Δαμ Ζαφ Θαλ Καρ Λαμ Μαν Παλ Ρουσ Σταμ".split(),
}
SURNAME_MIDDLES = {
    "Latin": "a an e en er i in o or u".split(),
    "Cyrillic": "ак ан ар ел ен ик ил ол ор ун".split(),
    "Greek": "αν αρ ατ ελ ιδ ιν ιτ ολ ον ουρ".split(),
}
SURNAME_ENDINGS = {
    ("Latin", "any"): "berg by dale ford ley mont ton wick".split(),
    ("Cyrillic", "female"): "ева ина ова ская".split(),
    ("Cyrillic", "male"): "ев ин ов ский".split(),
    ("Greek", "female"): "άκη άτου ίδου οπούλου".split(),
    ("Greek", "male"): "άκης άτος ίδης όπουλος".split(),
}

# Regexes that classify a surname by script and gender. Order matters: the first match is used.
SURNAME_PATTERNS = {
    ("Cyrillic", "female"): r"^\p{IsCyrillic}.*[ая]$",
    ("Cyrillic", "male"): r"^\p{IsCyrillic}",
    ("Greek", "male"): r"^\p{IsGreek}.*ς$",
    ("Greek", "female"): r"^\p{IsGreek}",
    ("Latin", "any"): "",
}
