"""Operations that turn raw text, vectors and dialogues into training data."""
