"""Best-fit bin packing in logarithmic time per item (Ding et al., "Fewer truncations improve language modeling")."""


class BestFitPacker:
    """Pack items into sequentially numbered windows of fixed ``capacity``, tracking free space in a segment tree.

    Leaf r stores r if any window has exactly r free space, otherwise 0. Internal nodes store their subtree's maximum.
    """

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows_with: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting window, opening a new one if needed. Return the window id and offset."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"an item of size {size} does not fit windows of {self.capacity}"
            )
        if self._most_room[1] < size:
            window_id, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            free_space = self._least_room(size)
            window_id = self._windows_with[free_space].pop()
            self._update(free_space)
        if free_space > size:
            self._windows_with.setdefault(free_space - size, []).append(window_id)
            self._update(free_space - size)
        return window_id, self.capacity - free_space

    def _least_room(self, size: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        max_free_space = free_space if self._windows_with[free_space] else 0
        while node and tree[node] != max_free_space:
            tree[node] = max_free_space
            max_free_space = max(max_free_space, tree[node ^ 1])
            node = node // 2
