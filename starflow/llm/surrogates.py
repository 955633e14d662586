"""Replace personal data by surrogates of the same kind, with DataFrame functions only.

Entities are found by pattern. A keyed hash gives every distinct entity a replacement of its type
and format: digits for digits in the same layout, a valid check digit for card numbers, valid
octets for addresses, first names of the same gender and script. One entity has one surrogate in
the whole corpus, however a mention is laid out, and no two entities share one: collisions, also
with real entities, are found and drawn again.

Names are found by their title. First names and surnames are entities of their own, and every word
of a name is replaced wherever it stands in the same text, with a title or without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.tables import numbered, restored, stored
from starflow.session import checkpoint_root

_WORD = r"[\p{L}\p{N}._%+-]"
_TITLES = {"f": "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа", "m": "Mr|Herr|Monsieur|Señor|Господин",
           "n": "Dr|Prof|Professor|Doctor"}
#: Letters of scripts with capitals; others may follow a name without a space.
_CASED = r"[\p{Lu}\p{Ll}\p{Lt}\p{M}]"
_NAME = rf"(?!(?:{'|'.join(_TITLES.values())})(?!{_CASED}))\p{{Lu}}(?:{_CASED}|['’-](?={_CASED}{{2}}))++"
#: Initials and particles within a name; they stay.
_BETWEEN = (r"(?:(?:\p{Lu}\.|von|van|vom|zu|zum|zur|der|den|de|del|della|di|da|do|dos|das|du|la|las|le|los|el|al|bin|ibn|ten|ter|y|e) )"
            r"{0,4}+")
TITLED = rf"(?<!{_CASED})(?:{'|'.join(_TITLES.values())})\.? {_BETWEEN}{_NAME}(?: {_BETWEEN}{_NAME})*+"
#: Any word that could be part of a name.
_CAPITALISED = rf"(?<!{_CASED}){_NAME}"
_LABEL = r"""(?=[past])(?:password|passwd|token|secret|api_key)\s?[=:]\s?["']?"""
_IN_SECRET = "[A-Za-z0-9+/_=~!@#$%^*-]"
#: A run of any length, with dots and colons inside but not at its end, where they close a sentence.
_SECRET = rf"(?=\.*+{_IN_SECRET}(?:[.:]*+{_IN_SECRET}){{5}})\.*+{_IN_SECRET}++(?:[.:]++{_IN_SECRET}++)*+"
#: Mentions by type, but for names; the first match wins. Each type says what may not stand before it, so that text
#: without spaces between words, compound labels and numbers after a letter are covered.
PATTERNS = {
    "secret": rf"{_LABEL}{_SECRET}|(?=A)(?<![A-Z0-9])AKIA[A-Z0-9]{{12,20}}(?![A-Za-z0-9])"
              r"|(?=[0-9a-f]{32})(?<![0-9a-f])(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{32,}+(?![A-Za-z0-9])",
    "email": rf"(?<!{_WORD}){_WORD}++@[\p{{L}}\p{{N}}-]{{1,63}}(?:\.[\p{{L}}\p{{N}}-]{{1,63}})+",
    "iban": r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?<![0-9])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|(?<![0-9])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"
             r"|(?<![0-9])(?<![0-9][ .-])(?:(?:1[ .-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}|0[0-9]{2,4} [0-9]{3,4} [0-9]{3,4})(?![ .-]?[0-9])",
    "number": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}
_NUMERIC = "ip", "phone", "number", "card"
#: The first character rules most places out before any look-behind is tried.
ANY = ("|".join(p for k, p in PATTERNS.items() if k not in _NUMERIC)
       + "|(?=[0-9+(])(?:" + "|".join(PATTERNS[k] for k in _NUMERIC) + ")")
#: First names by script and gender (n: either), and syllables that lengthen names and make last names.
LATIN, CYRILLIC, GREEK = "Latin", "Cyrillic", "Greek"
FIRST_NAMES = {
    LATIN: {"f": "Anna Clara Elena Emma Ida Julia Laura Maria Nora Olivia Rosa Sofia".split(),
            "m": "Adam Daniel Emil Felix Hugo Jonas Leo Martin Oscar Paul Simon Victor".split(),
            "n": "Alexis Charlie Jamie Kim Noel Robin Sascha Toni".split()},
    CYRILLIC: {"f": "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
               "m": "Антон Борис Денис Иван Максим Олег Павел Сергей".split(),
               "n": "Валя Женя Саша Шура".split()},
    GREEK: {"f": "Άννα Ελένη Ζωή Ιωάννα Μαρία Σοφία".split(),
            "m": "Ανδρέας Γιάννης Λουκάς Νίκος Πέτρος Σπύρος".split(),
            "n": "Αλεξ Νικολ Φανι Χαρι".split()},
}
SYLLABLES = {LATIN: "ba den fol gar hul kem lin mor nas pel ric sten tav vor wil zan".split(),
             CYRILLIC: "бар вел гор дан зим кол лен мар нов пет рос сол тар чер шев яр".split(),
             GREEK: "βα γαρ δεν ζαν θελ κομ λιν μορ νασ πελ ρικ σταν ταβ φολ χαν ψιλ".split()}
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def may_hold_entity(text: Column) -> Column:
    """A quick test that every text with an entity passes."""
    found = text.rlike("[0-9@=:]")
    for start in "AKIA", "Mr", "Ms", "Miss", "Frau", "Madame", "Herr", "Monsieur", "Señor", "Госпо", "Dr", "Prof", "Doctor":
        found = found | text.contains(start)
    return found


def type_of(mention: Column) -> Column:
    """The entity type of a matched piece of text, by its own form."""
    m = mention
    return (F.when(m.rlike(rf"\A{_LABEL}"), "secret").when(m.contains("@"), "email").when(m.rlike(r"\A(?:[0-9]{1,3}\.){3}[0-9]{1,3}\z"), "ip")
            .when(m.rlike(r"\A[+(]"), "phone").when(m.rlike(r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"), "number")
            .when(m.rlike(r"\A[0-9](?:[ -]?[0-9]){12,18}\z"), "card").when(m.rlike(r"\A[0-9]{1,5}[ .-][0-9 .-]+\z"), "phone")
            .when(m.rlike(r"\A[A-Z]{2}[0-9]{2}[ A-Z0-9]+\z") & ~m.startswith("AKIA"), "iban").otherwise("secret"))


def _number(key: str, entity: Column, draw: Column, place: Column | int, below: int) -> Column:
    """A keyed pseudo-random number under ``below`` for one place of an entity's surrogate."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), entity, draw.cast("string"), F.lit(place).cast("string") if isinstance(place, int)
                                else place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % below


def _letter(alphabet: str, n: Column) -> Column:
    return F.substring(F.lit(alphabet), (n + 1).cast("int"), F.lit(1))


def _like(text: Column, key: str, entity: Column, draw: Column) -> Column:
    """``text`` with each digit and ASCII letter drawn anew among its kind; other letters too become
    lower-case ASCII, and all else stays."""
    def drawn(c: Column, i: Column) -> Column:
        n = lambda below: _number(key, entity, draw, i, below)
        return (F.when(c.rlike("[0-9]"), _letter(_DIGITS, n(10))).when(c.rlike("[A-Z]"), _letter(_UPPER, n(26)))
                .when(c.rlike(r"\p{L}"), _letter(_LOWER, n(26))).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _card(digits: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum is right."""
    body = F.reverse(F.split(F.expr("''") if digits is None else F.substring(digits, F.lit(1), F.length(digits) - 1), ""))
    double = lambda v: F.when(v > 4, 2 * v - 9).otherwise(2 * v)
    values = F.transform(body, lambda c, i: F.when(i % 2 == 0, double(c.cast("int"))).otherwise(c.cast("int")))
    total = F.aggregate(values, F.lit(0), lambda s, v: s + v)
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _name(entity: Column, key: str, draw: Column, gender: str | None = None) -> Column:
    """A first name of the gender, or a surname if none is given, in the entity's script. Each further
    draw lengthens it by a syllable, so that names are as short as distinctness allows."""
    def in_script(script: str) -> Column:
        pick = lambda words, place: F.element_at(F.array(*[F.lit(w) for w in words]), (_number(key, entity, draw, place, len(words)) + 1).cast("int"))
        more = F.concat(*[F.when(draw >= i, pick(SYLLABLES[script], i)).otherwise("") for i in range(1, 7)])
        if gender:
            return F.concat(pick(FIRST_NAMES[script][gender], 0), more)
        return F.initcap(F.concat(pick(SYLLABLES[script], 0), pick(SYLLABLES[script], 7), more))
    return (F.when(entity.rlike(r"\p{IsCyrillic}"), in_script(CYRILLIC)).when(entity.rlike(r"\p{IsGreek}"), in_script(GREEK))
            .otherwise(in_script(LATIN)))


def content_of(kind: Column, mention: Column) -> Column:
    """What makes two mentions one entity: digits of numbers, letters of addresses without case."""
    return (F.when(kind.isin("phone", "card", "number"), F.regexp_replace(mention, "[^0-9]", ""))
            .when(kind == "email", F.lower(mention)).when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
            .otherwise(mention))


def _candidate(key: str) -> Column:
    """The surrogate content of columns kind, entity and draw."""
    kind, entity, draw = F.col("kind"), F.col("entity"), F.col("draw")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(key, entity, draw, i, 254) + 1).cast("string")), ".")
    # Signs in a secret are drawn anew too: some secrets hold little else.
    signs = "+/_=~!@#$%^*-"
    drawn = _like(F.when(kind == "secret", F.translate(entity, signs, "a" * len(signs))).otherwise(entity), key, entity, draw)
    top = F.substring_index(entity, ".", -1)
    email = F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - F.length(top)), top)
    same_start = F.concat(F.substring(entity, 1, 1), F.substring(drawn, F.lit(2), F.length(drawn)))
    return (F.when(kind == "ip", octets).when(kind == "email", email).when(kind == "card", _card(same_start))
            .when(kind == "phone", same_start).when(kind == "iban", F.concat(F.substring(entity, 1, 2), F.substring(drawn, F.lit(3), F.length(drawn))))
            .when(kind == "first_f", _name(entity, key, draw, "f")).when(kind == "first_m", _name(entity, key, draw, "m"))
            .when(kind == "first_n", _name(entity, key, draw, "n"))
            .when(kind == "surname", _name(entity, key, draw))
            .otherwise(drawn))


def assign(entities: DataFrame, key: str, max_draws: int = 30) -> DataFrame:
    """Distinct surrogates for distinct (kind, entity) rows: columns kind, entity, surrogate.

    Where two entities draw one surrogate, or a surrogate is itself a real entity, all but the first
    draw again. After ``max_draws`` rounds, which only a type with almost as many entities as
    possible values needs, the call fails rather than merge two entities.
    """
    real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    rows = entities.select("kind", "entity", F.lit(0).alias("draw"))
    for _ in range(max_draws):
        rows = stored(rows.withColumn("surrogate", _candidate(key)))
        first = rows.groupBy("kind", "surrogate").agg(F.min(F.struct("draw", "entity")).alias("first"), F.count("*").alias("n"))
        taken = stored(first.join(real, ["kind", "surrogate"], "left").where("n > 1 OR real").select(
            "kind", "surrogate", F.when(F.col("real"), F.lit(None)).otherwise(F.col("first.entity")).alias("keeper")))
        if taken.isEmpty():
            return rows.select("kind", "entity", "surrogate")
        again = F.col("hit") & (F.col("keeper").isNull() | (F.col("keeper") != F.col("entity")))
        rows = rows.join(taken.withColumn("hit", F.lit(True)), ["kind", "surrogate"], "left").select(
            "kind", "entity", (F.col("draw") + F.coalesce(again, F.lit(False)).cast("int")).alias("draw"))
    raise ValueError(f"no distinct surrogates after {max_draws} draws")


def laid_out(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of one mention: its separators and its case."""
    seen = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), "[^A-Z0-9]", ""))
    filled = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("[A-Z0-9]"), F.substring(surrogate, seen(i), F.lit(1))).otherwise(c)), "")
    return (F.when(kind.isin("phone", "card", "number", "iban"), filled)
            .when((kind == "email") & (mention == F.upper(mention)), F.upper(surrogate)).otherwise(surrogate))


def _name_words(texts: DataFrame, text: Column) -> DataFrame:
    """Every word of the titled names of a text once, with its kind: the first of several words is a
    first name. Columns _text, mention, kind, lead, own and entity."""
    titled = texts.select("_text", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(TITLED), 0))).alias("titled"))
    title = rf"\A(?:{'|'.join(_TITLES.values())})\.? "
    of_title = lambda gender: F.col("titled").rlike(rf"\A(?:{_TITLES[gender]})\.? ")
    first = F.when(of_title("f"), "first_f").when(of_title("m"), "first_m").otherwise("first_n")
    words = F.regexp_extract_all(F.regexp_replace("titled", title, ""), F.lit(_CAPITALISED), 0)
    kinds = F.transform(words, lambda w, i: F.struct(w.alias("mention"), F.when((i == 0) & (F.size(words) > 1), first).otherwise("surname").alias("kind")))
    word = titled.select("_text", F.explode(kinds).alias("w")).groupBy("_text", "w.mention").agg(F.min("w.kind").alias("kind"))
    return word.select("_text", "mention", "kind", F.lit("").alias("lead"), F.col("mention").alias("own"), F.col("mention").alias("entity"))


def pseudonymise(docs: DataFrame, text: str, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and rows stay.

    ``count`` names a column for the number of replaced mentions, where each word of a name counts; an
    earlier column of that name is replaced. Null and empty texts stay as they are, with count 0. The same ``key`` gives the same surrogates on the same corpus; it must be
    kept secret, since whoever has it can test guesses. Only texts with an entity are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    kept, added = [c for c in docs.columns if c != count], [count] if count else []
    docs, own = docs.select(*numbered(kept)), f"c{kept.index(text)}"
    whole = F.col(own)
    has = F.coalesce(may_hold_entity(whole) & (whole.rlike(ANY) | whole.rlike(TITLED)), F.lit(False))
    gaps, found = F.split(whole, ANY, -1), F.regexp_extract_all(whole, F.lit(ANY), 0)
    texts = docs.where(has).withColumn("_text", F.sha2(whole, 256))
    mentions = texts.select("_text", F.explode(F.array_distinct(found)).alias("mention"))
    lead = F.regexp_extract("mention", rf"\A{_LABEL}", 0)
    mentions = mentions.distinct().select("_text", "mention", type_of(F.col("mention")).alias("kind"), lead.alias("lead")).withColumn(
        "own", F.expr("substring(mention, length(lead) + 1)")).withColumn("entity", content_of(F.col("kind"), F.col("own"))).unionByName(
        _name_words(docs.where(whole.rlike(TITLED)).withColumn("_text", F.sha2(whole, 256)), whole)).checkpoint()
    surrogates = assign(mentions.select("kind", "entity").distinct(), key)
    of_text = mentions.join(surrogates, ["kind", "entity"]).groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct(
        "mention", F.concat("lead", laid_out(F.col("kind"), F.col("own"), F.col("surrogate")))))).alias("_map"),
        F.bool_or(F.col("kind").isin("first_f", "first_m", "first_n", "surname")).alias("_named"))
    woven = lambda between, parts: F.array_join(F.flatten(F.zip_with(between, parts, lambda g, s: F.array(g, F.coalesce(s, F.lit(""))))), "")
    capitalised = lambda part: F.regexp_extract_all(part, F.lit(_CAPITALISED), 0)
    renamed = lambda part: woven(F.split(part, _CAPITALISED, -1), F.transform(capitalised(part), lambda w: F.coalesce(F.element_at("_map", w), w)))
    joined = woven(F.when(F.col("_named"), F.transform(gaps, renamed)).otherwise(gaps), F.transform(found, lambda m: F.element_at("_map", m)))
    names = F.aggregate(gaps, F.lit(0), lambda n, part: n + F.size(F.filter(capitalised(part), lambda w: F.element_at("_map", w).isNotNull())))
    n_replaced = F.size(found) + F.when(F.col("_named"), names).otherwise(0)
    changed = docs.where(has).withColumn("_text", F.sha2(whole, 256)).join(of_text, "_text").select(
        *[joined.alias(c) if c == own else c for c in docs.columns], n_replaced.alias("_n"))
    return docs.where(~has).withColumn("_n", F.lit(0)).unionByName(changed).select(*restored(kept), *[F.col("_n").alias(c) for c in added])
