"""Stop words, whose density distinguishes prose from lists, labels and keywords."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries in each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die diese du durch ein
        eine einem einen einer er es für haben hat ich ihr im in ist kann man mit nach nicht noch
        nur oder sein sich sie sind so über um und vom von vor war was wenn werden wie wir wird zu
        zum zur""",
    "en": """a about after all also an and are as at be been but by can could do for from had has
        have he her his how i if in into is it its may more my no not of on one or our out she so
        some than that the their them then there these they this to up was we were what when which
        who will with would you your""",
    "es": """a al como con cuando de del desde el ella en entre era es esta este fue ha hay la las
        le lo los más me muy no o para pero por porque que se si sin sobre son su sus también un una
        y ya""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et été être il ils je la le
        les leur mais ne nous on ont ou par pas plus pour que qui sa se ses son sont sur tout un une
        vous y""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
