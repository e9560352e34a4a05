"""Scripts that put no spaces between words, where each character counts as a word."""

#: Ranges for a pattern's character class: Thai and Lao, Myanmar, Khmer, Japanese kana, and Chinese
#: characters with their compatibility forms and extensions.
SPACELESS = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff"
)
