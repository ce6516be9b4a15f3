-- Story dimension: distinct cleaned stories keyed in (author, title) order.
{star}
SELECT StoryKey, StoryName, StoryAuthor, StoryType FROM story_dim
