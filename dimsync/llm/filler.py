"""Generate synthetic words and strings for the scanners' seed examples."""

import random
import string

# Common English words that are unrelated to credentials, licences or personal information.
COMMON_WORDS = """
the of and to in is that for it with as was on be at by this from or an are not but have which
we they you will can when after before about into more some other then there here also each
morning river garden paper window travel winter market story answer people house small large
simple quickly often report change result table value method example follow write read open
""".split()


def random_string(
    rng: random.Random, alphabet: str, min_len: int, max_len: int = 0
) -> str:
    """Generate a random string, of exactly ``min_len`` characters unless ``max_len`` is given."""
    return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len or min_len)))


def random_word(rng: random.Random, min_len: int = 2, max_len: int = 9) -> str:
    """Generate a pseudoword to simulate languages that the models have not seen."""
    return random_string(
        rng, string.ascii_lowercase + "aeiou" * 3 + "nrst" * 2, min_len, max_len
    )


def random_filler_text(rng: random.Random, min_words: int, max_words: int) -> str:
    """Generate neutral filler text from common English words and pseudowords."""
    english_prob = rng.random()
    return " ".join(
        rng.choice(COMMON_WORDS) if rng.random() < english_prob else random_word(rng)
        for _ in range(rng.randint(min_words, max_words))
    )
