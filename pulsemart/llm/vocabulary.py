"""Lowercase word lists."""

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have has had not but
    or an they he she we you his her their there which what who when where why how if each all
    de la le et les en des un du une que est pour par dans avec qui pas sur au il elle ce ne se
    der die und den von zu das sich mit auf für ist im nicht dem ein eine als auch es wie wenn
    el y los las del por con no una su para al lo como más pero sus si
    """.split())

# English numbers that are commonly spelled out in questions.
NUMBER_WORDS = tuple("""
    one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
    """.split())

# Units of length, mass, volume, time and money, and a few others. Each may take a plural "s".
UNITS = tuple("""
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile
    mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter litre cup pint gallon
    sec second min minute h hr hour day week month year
    cent dollar euro yen
    percent degree mph kph watt volt
    """.split())
